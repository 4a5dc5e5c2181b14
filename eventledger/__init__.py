"""Smart-contract event analytics on Spark that derives exact protocol state from raw logs."""

from eventledger.session import build_session
from eventledger.sources.ledger import Ledger

__all__ = ["Ledger", "build_session"]
