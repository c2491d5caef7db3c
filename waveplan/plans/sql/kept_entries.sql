SELECT * FROM ${log_entries} WHERE outcome = 'kept'
