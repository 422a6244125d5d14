"""Settings of one job run: the clock, the link signer and the portal transport."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from portalpub.functions.links import Signer, sql_hmac_signer
from portalpub.operators.portal import DryRunPortal, FlakyDryRunPortal, Transport
from portalpub.schemas import LINK_TTL_SECONDS, MAX_EXTRACT_BYTES


@dataclass(frozen=True)
class RunSettings:
    """Everything a job needs besides its tables.

    ``now`` is always passed in, so a run can be repeated with the same
    result. ``signer`` signs extract links; ``transport`` talks to the portal.
    Streams stamp each batch with ``now`` while ``pinned`` (rehearsals), and
    with the batch's real start time otherwise.
    """

    now: datetime
    signer: Signer
    transport: Transport = field(default_factory=DryRunPortal)
    files_base_url: str = "https://files.example/"
    link_ttl: int = LINK_TTL_SECONDS
    max_extract_bytes: int = MAX_EXTRACT_BYTES
    call_partitions: int | None = None
    pinned: bool = True

    def batch_time(self) -> datetime:
        """The time a stream batch is stamped with."""
        return self.now if self.pinned else datetime.now(timezone.utc)


# The rehearsal settings that the bundled sample tables are built around: their
# "now" is 2024-02-01 UTC, links are signed with a key meant to be seen, and
# the portal is the deterministic dry-run stand-in.
SAMPLE_NOW = datetime(2024, 2, 1, tzinfo=timezone.utc)
SAMPLE_SETTINGS = RunSettings(now=SAMPLE_NOW, signer=sql_hmac_signer("test-key"))

# The same rehearsal against a portal whose first attempt fails for ids ending in 0.
FLAKY_SAMPLE_SETTINGS = replace(SAMPLE_SETTINGS, transport=FlakyDryRunPortal())
