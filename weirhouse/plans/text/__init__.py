"""Word counts over text files and streams of text."""
