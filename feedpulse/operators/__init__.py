"""DataFrame transformations shared by the batch jobs, the streaming jobs and the reports."""
