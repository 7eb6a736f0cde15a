"""DuckDB queries for the deduplication reports. They compare words and bytes directly, without hashing."""

from string import ascii_lowercase, ascii_uppercase

from wattloom.llm.corpus import WORD

_TEXTS = "SELECT doc_id, coalesce(max(text), '') AS text FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id"


def _ngrams_sql(text: str, width: int) -> str:
    """Build SQL returning each word (``unit``) and the ``width``-gram it starts (``phrase``, null if incomplete)."""
    ngram_expr = " || ' ' || ".join(
        f"lead(unit, {offset}) OVER in_order" for offset in range(width)
    )
    return f"""
    SELECT *, {ngram_expr} AS phrase
    FROM (
        SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS unit
        FROM (SELECT doc_id, regexp_extract_all({text}, '{WORD}') AS words FROM texts)
    )
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    """


def _repeated_ngrams_sql(width: int) -> str:
    """Build SQL flagging ``units`` as ``removed`` when covered by an n-gram that also occurs in a lower ``doc_id``."""
    return f"""
    SELECT doc_id, place, unit,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS {width - 1} PRECEDING) AS removed
    FROM (
        SELECT doc_id, place, unit, (doc_id > earliest) IS TRUE AS repeats
        FROM units LEFT JOIN (SELECT phrase, min(doc_id) AS earliest FROM units GROUP BY phrase) USING (phrase)
    )
    """


REPEATED_PASSAGES = f"""
WITH texts AS ({_TEXTS}), units AS ({_ngrams_sql("text", 13)}), covered AS ({_repeated_ngrams_sql(13)})
SELECT doc_id, count(place) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(unit, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

REPEATED_BYTES = f"""
WITH texts AS ({_TEXTS}),
units AS (
    SELECT doc_id, place, hex(bytes[place:place]) AS unit,
           CASE WHEN place + 49 <= octet_length(bytes) THEN bytes[place:place + 49] END AS phrase
    FROM (SELECT *, unnest(range(octet_length(bytes))) + 1 AS place FROM (SELECT doc_id, encode(text) bytes FROM texts))
),
covered AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens_span
    FROM ({_repeated_ngrams_sql(50)})
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens_span) AS n_spans,
       sha256(unhex(coalesce(string_agg(unit, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS ({_TEXTS}),
units AS ({_ngrams_sql(f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')", 4)}),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, phrase FROM units WHERE phrase IS NOT NULL
    UNION ALL
    SELECT doc_id, string_agg(unit, ' ' ORDER BY place) FROM units GROUP BY doc_id HAVING count(*) < 4
),
entries AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner FROM entries a JOIN entries b USING (phrase) WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = texts.doc_id) AS n_shingles,
       (SELECT min(reached) FROM reach WHERE reach.doc_id = texts.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = texts.doc_id) AS n_links
FROM texts
"""
