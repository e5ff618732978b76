SELECT * FROM published_people
