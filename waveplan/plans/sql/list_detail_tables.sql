SELECT * FROM ${object_user_details} UNION ALL BY NAME SELECT * FROM ${object_dependent_details}
