"""Small hand-made corpora with known answers."""


def _a(ids, name):
    return {"ids": ids, "name": name}


def _p(pid, title, venue, authors, cites, topics, year=2020, abstract=None):
    return {"id": pid, "title": title, "paperAbstract": abstract, "year": year, "venue": venue,
            "authors": authors, "outCitations": cites, "topics": topics}


# p1: plain co-authorship; p2: name variant, empty name, unknown citation;
# p3: authors with zero and two ids; p4: no venue, repeated author and
# citation, self-citation; p5: isolated; p6: only an outgoing citation.
F1_ROWS = [
    _p("p1", "Alpha", "V1", [_a(["a1"], "Ann"), _a(["a2"], "Bo")], [], ["db"]),
    _p("p2", "Beta", "V1", [_a(["a1"], "Ann B."), _a(["a2"], "Bo"), _a(["a3"], "")], ["p1", "x9"], ["db", "ml"]),
    _p("p3", "Gamma", "V2", [_a(["a2"], "Bo"), _a([], "No Id"), _a(["a8", "a9"], "Two Ids")], ["p1", "p2"], ["ml"]),
    _p("p4", "Delta", "", [_a(["a4"], "Di"), _a(["a4"], "Di")], ["p1", "p1", "p4"], ["db"]),
    _p("p5", "Epsilon", "", [], [], []),
    _p("p6", "Zeta", "", [], ["p3"], ["ml"]),
]

# Exact ranks from the recurrence worked by hand: 1 step as fractions, 3 steps to 6 places.
F1_RANK_1 = {"V1": 481 / 330, "V2": 199 / 168, "a1": 3851 / 2310, "a2": 9671 / 4620, "a3": 6217 / 4620,
             "a4": 5 / 4, "p1": 15217 / 9240, "p2": 389 / 280, "p3": 55 / 24, "p4": 13 / 8, "p6": 1.0}
F1_RANK_3 = {"V1": 1.930868, "V2": 1.452163, "a1": 2.327145, "a2": 2.989011, "a3": 1.711034,
             "a4": 1.457031, "p1": 2.293241, "p2": 1.811336, "p3": 2.465335, "p4": 1.931641, "p6": 1.0}
F1_DEGREES = {"V1": 14, "V2": 4, "a1": 20, "a2": 24, "a3": 12, "a4": 4, "p1": 10, "p2": 11, "p3": 7,
              "p4": 8, "p6": 1, "x9": 1}
