"""Small corpora that the tests build, with odd rows among them."""

import os

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, start string"

#: Made up for the tests: nulls, empty and blank texts, repeated rows, rare characters.
ODD_TEXTS = [
    None, "", " ", "  \n\n ", "one", "two  spaces\tand tabs \n", "a,b. c!\n\nd", "ña ▁ ▁▁x", "\x00 zero", "日本語 テキスト",
    "don't <|endoftext|> </s>", "same text again", "same text again", "x" * 5000, "word " * 3000,
]


def odd_documents(spark, texts=None):
    texts = ODD_TEXTS if texts is None else texts
    rows = [(i * 3, t, "en", "s", len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    rows += [(None, "no id", None, None, None, None, None), (3, texts[-1], "en", "s", 0, None, None)] if texts else []
    return spark.createDataFrame(rows, SCHEMA)


def sample_documents(spark, data_dir, scale="sf0.01"):
    return spark.read.parquet(os.path.join(data_dir, scale, "documents.parquet"))
