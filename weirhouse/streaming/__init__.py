"""Stream into tables that remain correct across late data, shutdowns and restarts."""
