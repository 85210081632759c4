"""Small test corpora. All texts and vectors are synthetic."""

import random

from armsize.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document",
    "row",
    "id",
    "node",
    "score",
    "size",
    "lines",
    "tokens",
    "ids",
    "spans",
    "whole_text",
    "vector",
    "source_key",
    "offset",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "It's  two   spaces ,and\n\nlines \n end ",
    "they'll've 'S İstanbul ΟΔΟΣ. Straße é é! ÷, 12345 3.14",
    "日本語のテキスト 😀👩‍👩‍👧  nbsp  em\u0085 \x00\x1c\x7f ՘࢏",
    "before  <|endoftext|> after<|endoftext|><|startoftext|> <|endoftext|",
    "x" * 3000 + " " * 200 + "ab" * 700,
]


def generate_text(num_words, seed):
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sha",
        "vo",
        "é",
        "ber",
        "ni",
        "qua",
        "dor",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS])


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    padded_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(2)
    )


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).coalesce(2)
    )


def byte_tokenizer():
    return str(get_tokenizer_path(BYTE_TOKENIZER))


def word_tokenizer():
    return str(get_tokenizer_path(WORD_TOKENIZER))
