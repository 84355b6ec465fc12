from cabstand.llm import definitions, queries
from cabstand.llm.boilerplate import remove_boilerplate
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.corpora import run_sql, table, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
ROWS = [
    (1, "a", "menu\nfirst\n\nmenu\nlocal"),
    (2, "a", "local\n menu\t\r\nsecond\n"),
    (2, "a", "local\n menu\t\r\nsecond\n"),
    (2, "b", "menu\nlocal"),
    (3, None, "menu"),
    (4, "c", "Menu\n\n"),
    (5, "c", None),
    (None, "b", "third\nmenu"),
]


def test_cleaned_texts_match_reference_sql(spark, any_corpus):
    expected = run_sql(definitions.TEXTS_WITHOUT_BOILERPLATE, any_corpus)
    assert_same_rows(queries.texts_without_boilerplate(spark, any_corpus), expected)


def test_removes_only_lines_meeting_min_sites(spark, as_if_large):
    docs = with_clashing_columns(table(spark, DOCUMENT_SCHEMA, ROWS))
    cleaned_df = remove_boilerplate(docs, min_sites=3)
    assert cleaned_df.columns == docs.columns
    assert values(cleaned_df, "doc_id", "text", "n_lines", "n_removed") == [
        (1, "first\n\nlocal", 4, 2),
        (2, "local", 2, 1),
        (2, "local\nsecond\n", 3, 1),
        (2, "local\nsecond\n", 3, 1),
        (3, "", 1, 1),
        (4, "Menu\n\n", 1, 0),
        (5, None, 0, 0),
        (None, "third", 2, 1),
    ]


def test_keep_first_preserves_line_in_first_document(spark):
    cleaned_df = remove_boilerplate(
        table(spark, DOCUMENT_SCHEMA, ROWS), min_sites=3, keep_first=True
    )
    assert values(cleaned_df.where("contains(text, 'menu')"), "doc_id") == [1]


def test_threshold_is_exact_despite_sketch_error(spark):
    site_counts = [3, *range(290, 311), 900]
    rows = [
        (n, f"site{n}", "\n".join(str(count) for count in site_counts if n < count))
        for n in range(900)
    ]
    cleaned_df = remove_boilerplate(
        table(spark, DOCUMENT_SCHEMA, rows), min_sites=300, sketch_bits=7
    )
    (remaining_text,) = values(cleaned_df.where("doc_id = 0"), "text")
    assert remaining_text.split() == [
        str(count) for count in site_counts if count < 300
    ]
