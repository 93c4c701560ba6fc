import collections
import random
import re

from cohortloom.llm import queries
from cohortloom.llm.line_quality import QualityRules, clean_documents, evaluate_quality
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents,
    read_generated_documents,
    generate_random_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

split_words = re.compile(r"[^\x20\x09-\x0D]+").findall


def brute_force_line_quality(rows, rules=QualityRules()):
    rows = [
        (doc_id, (text or "").split("\n"), host)
        for doc_id, text, _, host in rows
        if doc_id is not None
    ]
    doc_ids_by_line = collections.defaultdict(set)

    def line_key(host, line):
        return host, re.sub("[0-9]+", "0", " ".join(split_words(line)).lower())

    for doc_id, lines, host in rows:
        for key in (line_key(host, line) for line in lines if split_words(line)):
            doc_ids_by_line[key].add(doc_id)
    for doc_id, lines, host in rows:
        words, nonblank_lines = split_words("\n".join(lines)), [
            line for line in lines if split_words(line)
        ]
        ngrams = list(zip(*(words[start:] for start in range(5))))
        ngram_counts = collections.Counter(ngrams)
        repeated_word_count = len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(5)
            }
        )
        max_docs = rules.max_line_documents
        removed_lines = [
            index
            for index, line in enumerate(lines)
            if len(doc_ids_by_line[line_key(host, line)]) > max_docs
        ]
        remaining_word_count = len(words) - sum(
            len(split_words(lines[index])) for index in removed_lines
        )
        fails_rules = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
        depleted = bool(removed_lines) and (
            remaining_word_count < 10
            or remaining_word_count < rules.min_left_share * len(words)
        )
        chars = "".join(words)
        symbol_count = sum(map(chars.count, "#*$%&|<>"))
        metrics = (
            len(words),
            len(chars),
            symbol_count,
            len(nonblank_lines) - len(set(nonblank_lines)),
            repeated_word_count,
        )
        yield doc_id, *metrics, fails_rules, not (
            fails_rules or depleted
        ), depleted, removed_lines, remaining_word_count


def test_matches_brute_force_on_generated_documents(spark, data_dir, any_scale):
    rows = [
        (row["doc_id"], row["text"], row["lang"], row["source"])
        for row in read_generated_documents(data_dir)
    ]
    expected = sorted(
        (*row[:-2], row[-1], len(row[-2])) for row in brute_force_line_quality(rows)
    )
    result_df = queries.line_frequency_verdicts(spark, data_dir)
    assert collect_sorted_rows(result_df) == expected and not uses_python_udf(result_df)
    assert sum(row[-1] > 0 for row in expected) > 20


def test_matches_brute_force_on_edge_case_and_random_rows(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A\t",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        " ",
        "😀#",
        "7",
        "<>",
    ]
    rows = [
        (
            rng.randint(0, 250),
            "".join(rng.choices(fragments[: 2 + n % 12], k=n % 70)),
            "en",
            rng.choice(["x", None]),
        )
        for n in range(400)
    ]
    rows += [
        (300, None, None, None),
        (None, "a", "en", "x"),
        *rows[:30],
        (301, f"{generate_random_text(0, 60_000)}\n" * 2, "en", "x"),
    ]
    rules = QualityRules(max_line_documents=2)
    assert collect_sorted_rows(
        evaluate_quality(with_conflicting_columns(make_documents(spark, rows)), rules)
    ) == sorted(brute_force_line_quality(rows, rules))
    assert (
        evaluate_quality(make_documents(spark, [])).isEmpty()
        and clean_documents(make_documents(spark, [])).isEmpty()
    )


def test_results_are_independent_of_host_size(spark):
    # Synthetic data: six copies of a template, six texts sharing a footer, and five copies (too few to be boilerplate).
    texts = (
        [generate_random_text(0, 20)] * 6
        + [f"{generate_random_text(n, 20)}\nAll rights reserved" for n in range(1, 7)]
        + [generate_random_text(7, 20)] * 5
    )
    rows = [(n, text, "en", "small") for n, text in enumerate(texts)]
    rows += [(100 + n, text, "en", "large") for n, text in enumerate(texts)]
    rows += [
        (n, generate_random_text(n, 10), "en", "large") for n in range(200, 20_200)
    ]
    result_df = (
        evaluate_quality(make_documents(spark, rows))
        .filter("doc_id < 200")
        .select("doc_id", "kept", "removed_lines")
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == 2 * (
        [(False, [0])] * 6 + [(True, [1])] * 6 + [(True, [])] * 5
    )


def test_removes_boilerplate_per_host_and_drops_documents_left_too_short(spark):
    rows = [
        (n, f"{generate_random_text(n, 20)}\n\nPage {n} of  99", "en", "shop")
        for n in range(5)
    ]
    rows += [
        (5, f"PAGE 7 OF 12\n{generate_random_text(5, 9)}", "en", "shop"),
        (6, f"{generate_random_text(6, 20)}\nPage 1 of 99", "en", "blog"),
    ]
    cleaned_df = clean_documents(with_conflicting_columns(make_documents(spark, rows)))
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text")) == [
        *((n, f"{generate_random_text(n, 20)}\n") for n in range(5)),
        rows[6][:2],
    ]
    assert set(collect_sorted_rows(cleaned_df.select(*CONFLICTING_COLUMNS))) == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }
