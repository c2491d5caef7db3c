"""Structured Streaming jobs that update stored tables as log files arrive.

Log rows can arrive days late and must still be counted, so these jobs do not use watermarks, which
would drop them. Each job starts and returns a streaming query. Its checkpoint is kept in the store
alongside its tables, so restarting the job on the same store resumes where it stopped.
"""
