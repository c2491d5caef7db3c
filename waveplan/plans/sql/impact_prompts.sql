SELECT database_name, schema_name, model_name, object_type, impact_prompt FROM ${classifier_prompts}
