"""Jobs that move records between stores: relays, archives, topics, replays and databases."""
