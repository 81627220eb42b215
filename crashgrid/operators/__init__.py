"""DataFrame -> DataFrame building blocks of the crash, feed and risk jobs."""
