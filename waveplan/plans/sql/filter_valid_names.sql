SELECT * FROM ${split_object_name} WHERE object_name <> ''
