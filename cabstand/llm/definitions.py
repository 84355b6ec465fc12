"""Simple DuckDB reference implementations of corpus queries, used for expected test results."""

from importlib import resources


def _read_sql(name: str) -> str:
    return (resources.files("cabstand.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


URL_VERDICTS = _read_sql("url_verdicts")
TEXTS_WITHOUT_BOILERPLATE = _read_sql("texts_without_boilerplate")
UNIGRAM_SCORES = _read_sql("unigram_scores")
MAXIMAL_CONVERSATIONS = _read_sql("maximal_conversations")
NEAR_DUPLICATE_COMPONENTS = _read_sql("near_duplicate_components")
