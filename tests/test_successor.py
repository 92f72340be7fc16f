"""The successor and next status for every combination of link kinds and own
next status."""

from itertools import product

from rollrate.functions import domains as D
from rollrate.operators.migration import resolve_successor


def expected(own, hidden, event, reported):
    if reported:
        return ("reported", D.RESTRUCTURED if "restructured" in reported else D.REFINANCED)
    if event:
        return ("event", D.POTENTIAL_RESTRUCTURED)
    return ("hidden", D.POTENTIAL_REFINANCED) if hidden else (None, own)


def test_every_combination_of_links(spark):
    reports = [(), ("refinanced",), ("restructured",), ("refinanced", "restructured")]
    cases = list(product([None, 1, 2, 3, 4, 5], [False, True], [False, True], reports))
    loans = spark.createDataFrame([(f"L{k}", 1, own) for k, (own, *_) in enumerate(cases)], "loan_id string, month int, next_status int")
    links = [
        (f"L{k}", 1, "hidden" if h else None, "event" if e else None, "reported" if r else None, "restructured" in r if r else None, "refinanced" in r if r else None)
        for k, (_, h, e, r) in enumerate(cases)
    ]
    schema = "loan_id string, month int, h4_successor string, h8_successor string, rep_successor string, rep_restructured boolean, rep_refinanced boolean"
    found = {r.loan_id: (r.successor_id, r.next_status) for r in resolve_successor(loans, spark.createDataFrame(links, schema)).collect()}
    assert found == {f"L{k}": expected(*case) for k, case in enumerate(cases)}
