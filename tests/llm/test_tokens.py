import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm import tokens
from tests.llm.rows import ODD_TEXTS, prose, table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _content():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


def test_every_stored_prefix_count_equals_an_encoding(spark):
    texts = ODD_TEXTS + [prose(1, 40), "Don't STOP!!\r\nnow…", "été été 🙂🙂", prose(2, 30_000)]
    rows = table(spark, texts + texts[:3])
    got = {r.doc_id: r for r in tokens.prefix_token_counts(rows, _content()).collect()}
    library = Tokenizer.from_file(PATH)
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    assert len(got) == len(texts) + 3
    for i, text in enumerate(texts):
        data = (text or "").encode()
        ends, at = got[i].word_ends, got[i].tokens_at
        assert got[i].n_bytes == len(data)
        assert (at[-1] if at else 0) == count(text or "")
        for end, n in list(zip(ends, at))[:50]:
            assert n == count(data[:end].decode())


def test_budget_is_the_longest_run_of_words(spark):
    table_ = tokens.prefix_token_counts(table(spark, [prose(3, 50), "", None]), _content())
    rows = table_.select("doc_id", "word_ends", "tokens_at", tokens.total_tokens().alias("n"),
                         tokens.bytes_within(20).alias("fit")).orderBy("doc_id").collect()
    fitting = [e for e, n in zip(rows[0].word_ends, rows[0].tokens_at) if n <= 20]
    assert rows[0].fit == fitting[-1] and [r.fit for r in rows[1:]] == [0, 0] and rows[1].n == 0


def test_forgetting_words_changes_nothing_and_no_rows_give_none(spark):
    small, large = tokens.PrefixCounter(_content(), memo_words=3), tokens.PrefixCounter(_content())
    texts = [prose(i, 20).encode() for i in range(6)]
    for text in texts:
        assert small.tables([text])[0][1].tolist() == large.tables([text])[0][1].tolist()
    empty = table(spark, ["x"]).where(F.lit(False))
    assert tokens.prefix_token_counts(empty, _content()).count() == 0
