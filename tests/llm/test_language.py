from pyspark.sql import functions as F

from pricelens.llm import language
from tests.llm.rows import ODD_TEXTS, prose, table


def test_held_out_texts_get_their_language(spark):
    langs = ["aa", "bb", "cc"]
    rows = [(i, prose(i, 10 + i % 80, langs[i % 3]), langs[i % 3]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    dictionaries = language.learn_dictionaries(docs.where("doc_id % 2 = 0"))
    assert sorted(dictionaries) == langs
    found = language.identify_language(docs.where("doc_id % 2 = 1"), dictionaries).collect()
    right = [r.lang_pred == langs[r.doc_id % 3] for r in found]
    assert len(found) == 300 and sum(right) >= 294
    assert all(0 <= r.score <= 1 and not r.rejected for r in found)


def test_odd_texts_and_rejection(spark):
    dictionaries = {"aa": language.normalised(prose(1, 900)), "bb": language.normalised(prose(1, 900, "bb"))}
    texts = ODD_TEXTS + [prose(2, 3000), "zq" * 60]
    got = {r.doc_id: r for r in language.identify_language(table(spark, texts), dictionaries, min_margin=0.001).collect()}
    assert len(got) == len(texts)
    assert [got[i].lang_pred == "und" and got[i].rejected for i in range(4)] == [True] * 4
    assert got[len(ODD_TEXTS)].lang_pred == "aa" and not got[len(ODD_TEXTS)].rejected
    assert got[len(texts) - 1].rejected  # fits both languages alike
    signs = table(spark, ["½ 12", "² Ⅷ", "_", "½ é"])
    assert [r.lang_pred == "und" for r in language.identify_language(signs, dictionaries).sort("doc_id").collect()] == [
        True, True, True, False]
    docs = table(spark, texts)
    assert {r.lang_pred for r in language.identify_language(docs, {}).collect()} == {"und"}
    assert language.learn_dictionaries(docs.where(F.lit(False))) == {}


def test_dictionaries_take_from_every_row_and_all_of_it(spark):
    long = prose(5, 60_000, "aa")
    docs = table(spark, [long] + [f"{prose(i, 3)} w{chr(97 + i)}" for i in range(20)], extra=False).withColumn("lang", F.lit("aa"))
    content = language.learn_dictionaries(docs, rows=100)["aa"]
    assert len(content) <= language.DICTIONARY_BYTES and len(content) > language.DICTIONARY_BYTES - 300
    assert all(f"w{chr(97 + i)}".encode() in content for i in range(20))
    data = language.normalised(long)
    places = [k * 10 // len(data) for k in range(0, len(data), language.PASSAGE_BYTES)
              if data[k:k + language.PASSAGE_BYTES] in content]
    assert set(places) == set(range(10))  # every tenth of the long text
    assert language.learn_dictionaries(docs, rows=100) == {"aa": content}


def test_smallest_size_decides_as_compressing_by_hand_does(spark):
    import zstandard as zstd
    dictionaries = {lang: language.normalised(prose(1, 4000, lang)) for lang in ("aa", "bb", "cc")}
    texts = [prose(i, 30, ("aa", "bb", "cc")[i % 3]) for i in range(60)]
    best = {}
    for i, text in enumerate(texts):
        sizes = {lang: len(zstd.ZstdCompressor(19, dict_data=zstd.ZstdCompressionDict(data, zstd.DICT_TYPE_RAWCONTENT))
                           .compress(text.encode())) for lang, data in dictionaries.items()}
        best[i] = min(sizes, key=sizes.get)
    got = {r.doc_id: r.lang_pred for r in language.identify_language(table(spark, texts), dictionaries).collect()}
    assert got == best


def test_short_clean_texts_stay(spark):
    dictionaries = {lang: language.normalised(prose(1, 900, lang)) for lang in ("aa", "bb")}
    texts = ["lo", "balo miter", prose(3, 4), prose(4, 30), "zq" * 60, "zq" * 30]
    got = language.identify_language(table(spark, texts), dictionaries, min_margin=0.001).sort("doc_id").collect()
    assert [r.rejected for r in got] == [False, False, False, False, True, True]


def test_all_of_a_long_text_counts(spark):
    dictionaries = {lang: language.normalised(prose(1, 9000, lang)) for lang in ("aa", "bb")}
    texts = [prose(2, 700, a) + " " + prose(3, 40_000, b) for a, b in (("aa", "bb"), ("bb", "aa"))]
    got = {r.doc_id: r.lang_pred for r in language.identify_language(table(spark, texts), dictionaries).collect()}
    assert got == {0: "bb", 1: "aa"}
