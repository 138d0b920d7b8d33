"""Output sinks that publish atomically: readers see the complete new result or the previous one."""
