import re

from callscore.operators.backends import DryRunBackend, DryRunFactory
from callscore.operators.inference import SCORING_POLICY, generate


def _numbers(reply):
    out = []
    for m in re.finditer(r"-?[0-9]+", reply or "", flags=re.ASCII):
        v = int(m.group(0))
        out.append(v if -(2**63) <= v < 2**63 else 0)
    return out


def _usable(text):
    body = text[1:] if text.startswith("\ufeff") else text
    return body.strip() != "" and not body.lstrip().startswith("TRANSLATION FAILED:")


def test_a_long_prompt_is_sent_whole_but_never_as_one_string(spark):
    class Longest(DryRunBackend):
        def generate_parts(self, parts):
            return [f"{sum(map(len, parts))} {max(map(len, parts))}"]

    # Characters of two and three bytes, so that parts end inside some of them.
    docs = spark.range(1).selectExpr("id", "repeat('xåø北', 1000001) AS prompt")
    n, longest = map(int, generate(docs, "prompt", lambda: Longest("translate"), SCORING_POLICY).first().reply.split())
    assert n == 4_000_004 and longest <= 1 << 20
    translated = generate(docs, "prompt", DryRunFactory("translate"), SCORING_POLICY).first()
    assert (translated.reply, translated.status) == ("[no] " + "xåø北" * 1_000_001, "ok")
