"""Jobs that catalog, convert and quality-check an archive of SEG-Y seismic files."""
