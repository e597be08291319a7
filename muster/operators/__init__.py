"""DataFrame transformations for shifts, audiences, matching and allocation."""
