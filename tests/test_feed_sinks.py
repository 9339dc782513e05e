"""Message publishing order and the rolling archive."""

import glob
import os

from reviewlake.operators.messages import parse_messages
from reviewlake.plans import feed_jobs
from reviewlake.plans.sources import ReviewSources
from reviewlake.streaming import archive


def test_messages_written_in_replay_order(spark, data_root, scratch):
    src = ReviewSources(spark, f"{data_root}/sf0.01")
    msgs = feed_jobs.review_messages(src)
    path = os.path.join(scratch, "messages")
    feed_jobs.publish_messages(msgs, path)
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8", newline="\n") as fh:
            lines += fh.read().split("\n")[:-1]
    want = [r["payload"] for r in msgs.orderBy("seq").collect()]
    assert lines == want
    assert [r["seq"] for r in msgs.orderBy("seq").collect()] == list(range(1, len(want) + 1))
