from callscore.operators.inference import SCORING_POLICY, TRANSLATION_POLICY, PromptBlocked, call_with_retry
from callscore.operators.model_calls import retry_outcomes


def scripted(*events):
    """A backend replaying events: strings are replies, exceptions are raised."""
    queue = list(events)

    def generate(prompt):
        event = queue.pop(0)
        if isinstance(event, Exception):
            raise event
        return event

    return generate


def run(policy, *events):
    waits = []
    result = call_with_retry(scripted(*events), "p", policy, sleep=waits.append)
    return result.status, result.attempts, waits


def test_retry_policies():
    # Error texts made up for the test.
    limit = RuntimeError("429 Too Many Requests")
    assert run(TRANSLATION_POLICY, limit, limit, "ok") == ("ok", 3, [30.0, 60.0])
    assert run(SCORING_POLICY, limit, limit, "ok") == ("ok", 3, [30.0, 60.0])
    assert run(TRANSLATION_POLICY, RuntimeError("500"), "ok") == ("ok", 2, [5.0])
    assert run(SCORING_POLICY, RuntimeError("500"), "ok") == ("error", 1, [])
    assert run(TRANSLATION_POLICY, "", "ok") == ("ok", 2, [2.0])
    assert run(SCORING_POLICY, "", "ok") == ("empty", 1, [])
    assert run(TRANSLATION_POLICY, PromptBlocked()) == ("blocked", 1, [])
    quota = RuntimeError("QUOTA")
    status, attempts, waits = run(TRANSLATION_POLICY, *[quota] * 5)
    assert (status, attempts, sum(waits)) == ("exhausted", 5, 300.0)


def test_retry_replay_over_recorded_attempts(spark):
    # A request log made up for the test, with invented error texts.
    rows = [
        (1, "d1", "translate", 1, "error", "429 Too Many Requests"),
        (2, "d1", "translate", 2, "error", "Quota exceeded"),
        (3, "d1", "translate", 3, "ok", None),
        (4, "d1", "stability", 1, "error", "500 internal error"),
        (5, "d1", "drivers", 1, "empty", None),
        (6, "d2", "translate", 1, "error", "500"),
        (7, "d2", "translate", 2, "empty", None),
        (8, "d2", "translate", 3, "blocked", None),
        (9, "d3", "stability", 1, "error", "RESOURCE_EXHAUSTED: QUOTA"),
        (10, "d3", "stability", 1, "error", "RESOURCE_EXHAUSTED: QUOTA"),
        *[(20 + k, "d4", "drivers", k, "error", "429") for k in range(1, 6)],
    ]
    calls = spark.createDataFrame(rows, "request_id long, doc_path string, task string, attempt int, outcome string, error string")
    got = {(r.doc_path, r.task): (r.status, r.attempts, r.wait_seconds) for r in retry_outcomes(calls).collect()}
    assert got == {
        ("d1", "translate"): ("ok", 3, 90),
        ("d1", "stability"): ("error", 1, 0),
        ("d1", "drivers"): ("empty", 1, 0),
        ("d2", "translate"): ("blocked", 3, 7),
        ("d3", "stability"): ("incomplete", 1, 30),
        ("d4", "drivers"): ("exhausted", 5, 300),
    }
