SELECT inventor_id, name, country FROM first_inventor_records
