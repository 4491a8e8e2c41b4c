"""DuckDB SQL equivalents of the text queries."""

from claimloom.plans.duckdb_sql import SPACE

_WORDS_EXPR = f"regexp_extract_all(text, '[^{SPACE}]+')"


def _split_characters(expr: str) -> str:
    return f"regexp_extract_all({expr}, '(?s).')"


def _join_items(items: str, separator: str) -> str:
    return f"CASE WHEN text IS NOT NULL THEN coalesce(array_to_string({items}, '{separator}'), '') END"


def _deduplicate_in_order(items: str) -> str:
    return f"""
    SELECT doc_id, list(item ORDER BY pos) AS items FROM (
        SELECT doc_id, item, min(pos) AS pos
        FROM (SELECT doc_id, unnest({items}) AS item, generate_subscripts({items}, 1) AS pos FROM documents)
        GROUP BY ALL)
    GROUP BY doc_id"""


# DuckDB's case mapping is one-to-one, so handle the only common exception (sharp s to 'SS') explicitly.
_INITIAL_EXPR = "upper(replace(left(word, 1), 'ß', 'SS'))"

PALINDROME_WORDS = f"""
SELECT doc_id, {_join_items(f"list_reverse({_split_characters('text')})", "")} AS reversed_text,
       reversed_text = text AS is_palindrome,
       {_join_items(f"[w FOR w IN {_WORDS_EXPR} IF {_split_characters('w')} = list_reverse({_split_characters('w')})]", " ")} AS palindromes
FROM documents
"""

LETTER_PROFILE = f"""
SELECT doc_id, len(regexp_extract_all(text, '[aeiou]')) AS vowels, length(text) - vowels AS other_chars,
       {_join_items("list_sort(list_distinct(regexp_extract_all(text, '[aeiou]')))", "")} AS distinct_vowels
FROM documents
"""

CHARACTER_COUNTS = f"""
SELECT doc_id, ch, count(*) AS occurrences, min(pos)::INTEGER AS first_pos
FROM (SELECT doc_id, unnest({_split_characters("text")}) AS ch, unnest(range(length(text))) AS pos FROM documents)
GROUP BY ALL
"""

COUNT_OCCURRENCES = """
SELECT doc_id, needle, len(string_split(text, needle)) - 1 AS occurrences
FROM (SELECT *, unnest(['a', 'ee', '. ']) AS needle FROM documents)
"""

FIRST_UNIQUE_CHAR = f"""
SELECT doc_id, arg_min(ch, first_pos) AS ch, min(first_pos) AS char_pos
FROM documents LEFT JOIN (FROM ({CHARACTER_COUNTS}) WHERE occurrences = 1) USING (doc_id) GROUP BY doc_id
"""

TITLE_CASE_ACRONYM = f"""
SELECT doc_id, {_join_items(f"[{_INITIAL_EXPR} || substr(word, 2) FOR word IN {_WORDS_EXPR}]", " ")} AS title_text,
       {_join_items(f"[{_INITIAL_EXPR} FOR word IN {_WORDS_EXPR}]", "")} AS acronym
FROM documents
"""

DEDUPE_SEGMENTS = f"""
WITH sentences AS ({_deduplicate_in_order("string_split(text, '. ')")}), words AS ({_deduplicate_in_order(_WORDS_EXPR)})
SELECT doc_id, {_join_items("sentences.items", ". ")} AS distinct_sentences, {_join_items("words.items", " ")} AS distinct_words
FROM documents LEFT JOIN sentences USING (doc_id) LEFT JOIN words USING (doc_id)
"""

SPLIT_AND_SPLICE = """
SELECT doc_id, len(string_split(text, 'o'))::INTEGER AS pieces, string_split(text, 'o')[2] AS second_piece,
       left(text, 6) AS head_text, nullif(right(text, 1), '') AS last_char,
       CASE WHEN length(text) > 6 THEN left(text, 6) || '6' || substr(text, 8) ELSE text END AS spliced
FROM documents
"""

FORMAT_TEXT = """
SELECT c_custkey, c_mktsegment || ' ' || c_name || ' ' || c_custkey AS positional_text,
       c_name || ' ' || c_name || ' ' || c_mktsegment AS named_text,
       CASE WHEN isfinite(c_acctbal) THEN printf('%10.2f', c_acctbal) END AS amount_text
FROM customer
"""
