SELECT database_name, schema_name, model_name, object_type, risk_prompt FROM ${classifier_prompts}
