"""Read-only reports on allocations, geography, audiences and past lists."""
