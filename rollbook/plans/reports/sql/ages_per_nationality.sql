SELECT DISTINCT nationality, age FROM people
