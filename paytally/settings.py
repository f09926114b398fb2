"""Run settings of the ledger job.

Every operator takes its settings as arguments; this module only holds the defaults
of one deployment (the registry namespace, the sender prefix, the tracked token) and
a small frozen dataclass that bundles them for the jobs.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

# Hash of the registry's root node: "0x" followed by 64 zeros.
ROOT_HASH = "0x" + "0" * 64

# Note labels that carry a provider's wallet and provider id.
WALLET_NOTE = "~wallet"
PROVIDER_ID_NOTE = "~provider-id"

# Defaults of the deployment the job tracks.
DEFAULT_NAMESPACE = "market.zeta"
DEFAULT_SENDER_PREFIX = "market-wallet."
DEFAULT_CONTRACT = "0x7a3f0c1de2b94d5a8e61f09c3b2d4e5f6a7b8c9d"
DEFAULT_CHAIN_ID = 8453
DEFAULT_FINALITY_BUFFER = 10
TOKEN_DECIMALS = 6
DEFAULT_AS_OF = _dt.datetime(2024, 3, 31, 0, 0, 0)

# A poll every 600 s plus 10 blocks of 2 s: later than this a landed row is late.
DEFAULT_LATE_AFTER_SECONDS = 620
DEFAULT_STALE_AFTER = _dt.timedelta(hours=24)

# Largest registry-derived lookup (providers, senders, accounts) that is broadcast to
# every task. Beyond it the join is a shuffle join, whose hot keys adaptive execution
# splits.
DEFAULT_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one ledger cycle."""

    namespace: str = DEFAULT_NAMESPACE
    sender_prefix: str = DEFAULT_SENDER_PREFIX
    contract: str = DEFAULT_CONTRACT
    chain_id: int = DEFAULT_CHAIN_ID
    buffer: int = DEFAULT_FINALITY_BUFFER
    as_of: _dt.datetime = field(default=DEFAULT_AS_OF)
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS

    def with_(self, **changes) -> "RunSettings":
        return replace(self, **changes)
