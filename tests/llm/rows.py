"""Small documents for the tests, all made up: plain, odd, repeated and long ones."""

import random

from pyspark.sql import types as T

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                     T.StructField("n_words", T.StringType()), T.StructField("fingerprint", T.StringType())])


def docs(spark, texts):
    """Documents 0, 1, ... with extra columns named like results."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS)


def odd_texts(seed=7, n=120, words="a b c d e ab The é ＊ 12 !!!  x don't <|endoftext|>".split()):
    """Texts from few words, so that they repeat each other in many ways."""
    rng = random.Random(seed)
    texts = [None, "", " ", "\n\n", "a", "A a\tA\r\na", "a " * 3000, "z" * 5000]
    for _ in range(n):
        texts.append("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "  "])
                             for _ in range(rng.randint(1, 40))))
    return texts + texts[-5:]
