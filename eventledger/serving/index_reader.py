"""Serve point lookups and SQL queries from a stored index, without needing the raw logs."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.functions.events import entity_id, parse_entity_id
from eventledger.index.store import EventIndex
from eventledger.index.typed import with_named_params
from eventledger.operators.joins import filter_by_keys
from eventledger.operators.ranking import top_k
from eventledger.serving import sql_access
from eventledger.sources.block_ranges import ALL_BLOCKS, BLOCKS_PER_BUCKET, BlockRanges
from eventledger.sources.ledger import create_literal_df
from eventledger.views import tokens
from eventledger.views.catalog import ENTITY_VIEWS
from eventledger.views.protocol import protocol_state
from eventledger.views.vaults import deduplicate_creations


@dataclass(frozen=True)
class IndexReader:
    """Reader for a single index version. Each query scans only the tables and block ranges it needs."""

    index: EventIndex
    chain_heads: DataFrame

    def status(self) -> DataFrame:
        """Return each chain's last indexed block (``as_of``), ``tip``, ``lag_blocks`` and ``sealed_through``."""
        return self.index.status(self.chain_heads)

    def recent(self, table: str, limit: int) -> DataFrame:
        """Return an event table's latest rows per chain, with their ``entity_id``; ``recency`` is 1 for the latest.

        Older blocks are scanned only for chains with fewer than ``limit`` rows in their most recent block range.
        """
        version = self.index.version
        start_blocks = {
            chain_id: last - BLOCKS_PER_BUCKET // 16
            for chain_id, last in self.index.last_blocks.items()
        }
        counts = dict(
            version.read(table, blocks=BlockRanges.since(start_blocks))
            .groupBy("chain_id")
            .count()
            .collect()
        )
        chains = {binding.chain_id for binding in self.index.manifest.bindings}
        scan_ranges = BlockRanges.since(
            {
                chain: start_blocks[chain] if counts.get(chain, -1) >= limit else 0
                for chain in chains
            }
        )
        latest = top_k(
            version.read(table, blocks=scan_ranges),
            ["chain_id"],
            [F.desc("_seq")],
            limit,
            "recency",
        )
        return latest.withColumn("entity_id", entity_id())

    def events(self, ids: Iterable[tuple[int, str]]) -> DataFrame:
        """Look up events by (chain id, entity id), with named ``params``. Unknown or malformed ids are skipped."""
        requests = [
            {"chain_id": chain_id, "id": requested_id} for chain_id, requested_id in ids
        ]
        requests = create_literal_df(
            self.index.version.spark, requests, "chain_id bigint, id string"
        )
        positions = requests.withColumns(parse_entity_id("id")).drop("id").dropna()
        matched = filter_by_keys(
            self.index.events(BlockRanges.around(positions)), positions
        )
        with_params = with_named_params(matched, self.index.manifest.tables.values())
        return with_params.withColumn("entity_id", entity_id()).drop("param_values")

    def balances(self, chain_id: int, holder: str) -> DataFrame:
        """Return an address's balance of every token it has sent or received. Empty if no token is indexed."""
        holder = holder.lower()
        transfers = self.index.ledger(BlockRanges.since({chain_id: 0})).token_transfers
        holder_transfers = transfers.filter(
            (F.col("from_address") == holder) | (F.col("to_address") == holder)
        )
        return tokens.select_balance_columns(
            tokens.BALANCE_AGGREGATION.of(tokens.balance_facts(holder_transfers))
        ).filter(F.col("holder") == holder)

    def relations(self, chain_id: int | None = None) -> sql_access.Relations:
        """Return the stored tables with all event parameters, plus the views, computing any not materialized."""
        version = self.index.version
        blocks = ALL_BLOCKS if chain_id is None else BlockRanges.since({chain_id: 0})
        chain_filter = "true" if chain_id is None else f"chain_id = {chain_id:d}"
        ledger = self.index.ledger(
            blocks, chain_heads=self.chain_heads.filter(chain_filter)
        )
        stored_names = [
            name
            for name in (*self.index.manifest.tables, *ENTITY_VIEWS)
            if name in version
        ]
        return {
            **sql_access.relations(deduplicate_creations(ledger), self.index.manifest),
            "protocol_state": partial(protocol_state, ledger),
            "provenance": lambda: self.status()
            .filter(chain_filter)
            .select("chain_id", "as_of", "sealed_through"),
            **{
                name: lambda name=name: version.read(name).filter(chain_filter)
                for name in stored_names
            },
        }

    def sql(
        self, statement: str, args: dict | None = None, user_views: str | None = None
    ) -> sql_access.QueryResult:
        """Run a read-only statement against all stored data, as of each chain's last indexed block."""
        spark = self.index.version.spark
        relations = self.relations()
        sql_access.register(spark, relations, user_views)
        return sql_access.QueryResult(
            sql_access.run_read_only_query(spark, statement, args),
            relations["provenance"](),
        )
