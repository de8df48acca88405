"""DuckDB SQL for the results of :mod:`reelroute.plans.words`."""


def _words(table: str, text_col: str) -> str:
    return rf"""(
        FROM (SELECT * EXCLUDE ({text_col}), unnest(regexp_split_to_array({text_col}, '[ \t\n\r\f]')) AS word FROM {table})
        WHERE regexp_matches(word, '^[m-qM-Q]'))"""


WORD_COUNTS = (
    f"SELECT word, count(*) AS n FROM {_words('corpus_lines', 'line')} GROUP BY word"
)

WORD_COUNT_JOB = f"SELECT word, (ascii(lower(word[1])) - ascii('m'))::INTEGER AS bucket, n FROM ({WORD_COUNTS})"

TOP_WORDS_PER_INITIAL = f"""
SELECT initial, row_number() OVER (PARTITION BY initial ORDER BY n DESC, word)::INTEGER AS word_rank, word, n,
       n / (sum(n) OVER (PARTITION BY initial))::DOUBLE AS share
FROM (SELECT *, lower(word[1]) AS initial FROM ({WORD_COUNTS}))
QUALIFY word_rank <= 5
"""

DOCUMENT_WORD_COUNT = f"""
SELECT lang, word, count(*) AS n, count(DISTINCT doc_id) AS n_documents FROM {_words('documents', 'text')} GROUP BY ALL
"""
