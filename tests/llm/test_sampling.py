from tests.llm.corpus import documents, create_df, random_text
from tickloom.llm.sampling import collect_texts, labelled_sample


def get_labelled_sample(spark, rows: list[tuple]):
    labels_df = create_df(
        spark, [(doc_id, doc_id % 2) for doc_id, _ in rows], "doc_id long, mark int"
    )
    return labelled_sample(documents(spark, rows), labels_df, "mark", len(rows))


def test_collects_full_texts_in_priority_order_within_byte_budget(spark):
    sample_df = get_labelled_sample(
        spark, [(i, random_text(50, i)[:100]) for i in range(60)]
    )
    expected = [row.text for row in sample_df.orderBy("priority").head(25)]
    assert collect_texts(sample_df, 2599)["text"].to_pylist() == expected


def test_samples_passages_from_oversized_texts_without_dropping_other_documents(spark):
    long_text = "".join(letter * 437 for letter in "abcdefghijklmnop")
    rows = [(i, "x" * 100 if i % 5 else long_text) for i in range(100)]
    texts = (
        collect_texts(get_labelled_sample(spark, rows), 10_000, text_bytes=100)
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert len(texts) == 100 and sum(map(len, texts)) <= 10_000
    assert texts[1] == "x" * 100 and set(texts[0]) == {*long_text, " "}
