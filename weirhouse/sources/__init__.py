"""Sources and sinks: feeds, JSON envelopes, text files, topics, databases and SEG-Y."""
