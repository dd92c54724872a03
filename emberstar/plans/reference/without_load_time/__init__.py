"""Reference SQL for jobs whose rows carry a load time chosen at run time.

The SQL returns every column but ``date_load``; tests compare the jobs with
it on all other columns.
"""
