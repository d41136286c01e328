"""Shared tracks against Python's own HMAC."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
from collections import Counter

from probewatch.plans import capture


def test_tokens_replace_addresses(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for secret in ("example-secret", "é" * 40):  # the second is longer than a hash block
        want = Counter()
        for r in capture.track_minutes_rollup(spark, folder).collect():
            day = str(dt.datetime.fromtimestamp(
                r.minute_ms / 1000, dt.timezone.utc).date())
            token = hmac.new(secret.encode(), f"{day}|{r.co_mac}".encode(), hashlib.sha256).hexdigest()
            want[day, r.id_counter, token, r.minute_ms, r.qt_rssi, r.qt_tracks] += 1
        found = capture.anonymous_tracks_export(spark, folder, secret).collect()
        assert Counter((str(r[0]), *r[1:]) for r in found) == want
