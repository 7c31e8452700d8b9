"""Jobs: the publication flow, sales reports, write-mode and incremental jobs."""
