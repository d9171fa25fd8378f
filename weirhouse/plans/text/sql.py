"""DuckDB reference query used to independently verify the word counts in tests."""

WORD_COUNT_STREAM = r"""
SELECT word, count(*) AS word_count
FROM (SELECT unnest(regexp_extract_all(text, '[^ \n\r]+')) AS word FROM conversations)
GROUP BY word
"""
