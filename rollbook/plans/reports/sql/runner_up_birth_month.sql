SELECT country, birth_month, num FROM birth_month_ranking WHERE place = 2
