SELECT row_id, if(lower(gender) = lower(predicted_gender), 1, 0) AS hit FROM people
