SELECT * FROM ${split_object_name} WHERE NOT regexp_full_match(user_name, '(?s)SYS.+|.+SERVICE')
