"""Analytics on the staged ledger: flows, behaviour, the transfer graph and approximate metrics."""
