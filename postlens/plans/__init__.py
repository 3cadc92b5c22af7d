"""Runnable jobs: each function takes a session and the folder of landed tables and returns
the job's result as a DataFrame. Jobs with outputs write them under the session's work folder."""
