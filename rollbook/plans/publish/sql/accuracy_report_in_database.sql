SELECT * FROM prediction_accuracy_by_country
