SELECT vehicle_id, model, model_year AS year FROM vehicles
