"""The weekly planning dataflow, from the input tables to new headers and members."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.config import PlannerConfig, RunSettings
from redtag.operators import (
    assembly,
    calendar,
    candidates,
    classification,
    eligibility,
    locations,
    markdowns,
    rules,
    supply,
    timing,
)
from redtag.operators.layout import (
    ProductPartitioning,
    part_of_slice,
    slice_partition_name,
)
from redtag.session import run_in_parallel
from redtag.sources.calendars import SuppliedCalendars
from redtag.sources.inputs import InputTables
from redtag.sources.scratch import work_table
from redtag.sources.store import PART

# Tables materialized in the product-location pair layout, and tables bucketed by product only.
_PAIR_TABLES = ("store_pairs", "priced_pairs")
_PRODUCT_TABLES = ("unaligned_candidates", "gated_matches", "kept_products")


class PlanningWeek:
    """The intermediate tables of a planning week, each built lazily on first access.

    Assigning a table overrides it for all downstream steps that haven't been accessed yet. This
    lets a job resume from an earlier job's output, and lets you try out other rules or outdates::

        week = PlanningWeek(inputs, run_date)
        week.overrides = proposed_overrides
        week.policies.show()
    """

    def __init__(
        self,
        inputs: InputTables,
        run_date: date,
        config: PlannerConfig = PlannerConfig(),
        calendars: SuppliedCalendars = SuppliedCalendars(),
    ):
        self.inputs = inputs
        self.run_date = run_date
        self.config = config
        self.calendars = calendars
        self._kept: set[str] = set()

    def keep(self, *tables: str) -> PlanningWeek:
        """Materialize these tables in order, so that downstream steps read the written results.

        This benefits tables with several consumers, and the smaller side of a large join: with
        accurate size statistics, Spark can often avoid shuffling the other side.
        """
        for table in tables:
            if table not in self._kept:
                df, bucketing = getattr(self, table), None
                if table in _PAIR_TABLES:
                    bucketing = self.layout.bucketing()
                elif table in _PRODUCT_TABLES:
                    df = self.layout.by_product(df)
                    bucketing = self.layout.product_bucketing()
                self.continue_from(table, work_table(df, table, bucketing))
        return self

    def continue_from(self, table: str, materialized_df: DataFrame) -> None:
        """Register a table that the caller has already materialized for use by downstream steps."""
        setattr(self, table, materialized_df)
        self._kept.add(table)

    def narrow_to(self, slices: Collection[timing.Slice]) -> None:
        """Restrict planning to the given type and season slices, pruning partitions if possible."""
        partitions = [part_of_slice(plan_slice) for plan_slice in slices]
        materialized_tables = self._kept & {"passing_matches", "candidate_log"}
        for table in ("priced_pairs", "receipts", "products", *materialized_tables):
            df = getattr(self, table)
            slice_filter = (
                F.col(PART).isin(partitions)
                if PART in df.columns
                else timing.in_slices(slices)
            )
            setattr(self, table, df.filter(slice_filter))

    def keep_side_by_side(self, *independent_tables: str) -> None:
        """Materialize tables in parallel with `keep`. They must not depend on each other."""
        run_in_parallel(
            self.inputs.spark,
            *(partial(self.keep, name) for name in independent_tables),
        )

    # Stored state and rules

    @cached_property
    def settings(self) -> RunSettings:
        """The stored settings, with defaults for invalid values. Jobs assign validated settings."""
        return rules.read_settings_with_defaults(self.inputs.setup("setting"))

    @cached_property
    def headers(self) -> DataFrame:
        """The live headers before this week's planning."""
        return self.inputs.headers

    @cached_property
    def members(self) -> DataFrame:
        """The live members before this week's planning."""
        return self.inputs.members

    @cached_property
    def holds(self) -> DataFrame:
        """The holds before this week's planning."""
        return self.inputs.holds

    @cached_property
    def overrides(self) -> DataFrame:
        """The override rules that determine each plan's pricing policy."""
        return self.inputs.setup("override_rule")

    @cached_property
    def outdates(self) -> DataFrame:
        """The lookup from fiscal_month_outdate and fiscal_week_outdate to outdate."""
        derived_outdates = calendar.get_next_outdates(
            self.inputs.calendar, self.run_date
        )
        return self.calendars.overrule_outdates(derived_outdates, self.run_date)

    @cached_property
    def dated_parameters(self) -> DataFrame:
        """All timing rules, with their outdates."""
        return rules.add_parameter_outdates(
            self.inputs.setup("parameter_rule"), self.outdates
        )

    @cached_property
    def active_parameters(self) -> DataFrame:
        """The timing rules active on the run date."""
        return rules.active_parameters(self.dated_parameters, self.run_date)

    @cached_property
    def cluster_groups(self) -> DataFrame:
        """The groups of store clusters that plans are built for."""
        return self.inputs.setup("cluster_group")

    @cached_property
    def store_groups(self) -> DataFrame:
        """The mapping of stores to cluster groups."""
        return locations.store_groups(self.inputs.stores, self.cluster_groups)

    # Classification

    @cached_property
    def exclusion_marks(self) -> DataFrame:
        """The attribute rows that exclude an item from planning."""
        udas = self.inputs.table("item_udas")
        return classification.exclusion_marks(udas, self.inputs.setup("uda_exclude"))

    @cached_property
    def item_attributes(self) -> DataFrame:
        """Season, plan group and exclusion flag per item."""
        udas = self.inputs.table("item_udas")
        codes = self.inputs.setup("code_detail")
        return classification.pivot_item_attributes(
            classification.get_season_attributes(udas, codes),
            classification.get_plan_group_attributes(udas, codes),
            self.exclusion_marks,
        )

    @cached_property
    def typed_skus(self) -> DataFrame:
        """Every SKU that has a season, with its SKU-level merchandise type."""
        inputs = self.inputs
        skus = classification.with_season_code(
            self.item_attributes, inputs.skus, inputs.setup("code_detail")
        )
        skus = classification.flag_hierarchy_exceptions(
            skus, inputs.setup("hier_exception"), inputs.classes
        )
        skus = classification.flag_group_rules(skus, self.active_parameters)
        return classification.assign_merch_types(skus, self.config.special_chain_id)

    @cached_property
    def described_skus(self) -> DataFrame:
        """`typed_skus` enriched with the plan group description."""
        return classification.add_plan_group_description(
            self.typed_skus, self.inputs.setup("uda_lookup")
        )

    @cached_property
    def chosen_classes(self) -> DataFrame:
        """Each product's representative type and season, with one row per plan group."""
        return classification.select_representative_class(
            self.described_skus, self.config.prefer_variant
        )

    @cached_property
    def classified_skus(self) -> DataFrame:
        """The SKUs that match their product's representative type and season."""
        self.keep("described_skus")
        return classification.filter_representative_skus(
            self.described_skus, self.chosen_classes
        )

    @cached_property
    def products(self) -> DataFrame:
        """Classified products with their style's hierarchy, used for kill prices and candidates."""
        return classification.with_style_hierarchy(
            self.chosen_classes, self.inputs.styles
        )

    # Eligibility

    @cached_property
    def plannable_styles(self) -> DataFrame:
        """The styles eligible for planning."""
        return eligibility.plannable_styles(self.inputs.table("item_master"))

    @cached_property
    def regular_stores(self) -> DataFrame:
        """The stores eligible for planning."""
        return locations.regular_stores(self.inputs.stores)

    @cached_property
    def stock_rows(self) -> DataFrame:
        """This week's stock snapshot for the regular stores."""
        return eligibility.filter_plannable_rows(
            self.inputs.snapshot(self.run_date), self.regular_stores
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """`stock_rows` partitioned by `layout` and aggregated per product-location pair."""
        fact_tables = (self.stock_rows, self.members, self.holds)
        return eligibility.summarize_pairs(*fact_tables, self.run_date, self.layout)

    @cached_property
    def new_pairs(self) -> DataFrame:
        """The plannable pairs on sale that are neither in a plan nor on hold."""
        unplanned_pairs = eligibility.filter_new_geo_prods(self.pairs)
        return eligibility.filter_plannable_pairs(
            unplanned_pairs, self.plannable_styles
        )

    @cached_property
    def final_discounts(self) -> DataFrame:
        """The discounts that determine each product's kill price, with its slice partition name."""
        products = self.products.withColumn(PART, slice_partition_name())
        return eligibility.final_discounts(
            products, self.inputs.classes, self.overrides
        )

    @cached_property
    def layout(self) -> ProductPartitioning:
        """The partitioning scheme of the pair tables."""
        snapshot = self.inputs.snapshot(self.run_date)
        return ProductPartitioning.fitted_to(snapshot, self.members, self.holds)

    @cached_property
    def store_pairs(self) -> DataFrame:
        """New pairs of all styles, with prices and receipt dates rolled up per product and store."""
        return eligibility.add_store_price_rollup(self.pairs)

    @cached_property
    def priced_pairs(self) -> DataFrame:
        """`store_pairs` filtered to plannable styles, with the kill price added."""
        run_in_parallel(
            self.inputs.spark,
            lambda: self.keep("products").final_discounts,
            lambda: self.layout,
        )
        # Materialized pairs are already bucketed by product, which avoids a snapshot scan and shuffle.
        stock_df = self.store_pairs if "store_pairs" in self._kept else self.stock_rows
        discounts = eligibility.get_product_discounts(
            stock_df, self.plannable_styles, self.final_discounts
        )
        priced_df = eligibility.with_kill_price(
            self.store_pairs, discounts, self.layout
        )
        return priced_df.filter("plannable").drop("plannable")

    @cached_property
    def priced_stock(self) -> DataFrame:
        """`priced_pairs` aggregated to one row per product and store."""
        return eligibility.aggregate_stock_by_store(self.priced_pairs)

    @cached_property
    def kill_price_items(self) -> DataFrame:
        """The items in `priced_stock` that are already at their kill (final) price."""
        return eligibility.kill_price_items(self.priced_stock)

    @cached_property
    def eligible_pairs(self) -> DataFrame:
        """The pairs eligible to become members this week."""
        return eligibility.exclude_pairs_at_kill_price(self.priced_pairs)

    @cached_property
    def new_stores(self) -> DataFrame:
        """The new stores, whose receipts are still ignored."""
        return calendar.new_stores(
            self.inputs.stores,
            self.inputs.calendar,
            self.run_date,
            self.config.new_store_days,
        )

    @cached_property
    def receipts(self) -> DataFrame:
        """Receipt dates per eligible product and cluster group."""
        return eligibility.aggregate_receipt_dates(
            self.priced_stock, self.store_groups, self.new_stores, self.members
        )

    @cached_property
    def unplanned_receipts(self) -> DataFrame:
        """The rows of `receipts` that have no plan yet."""
        return self.receipts.filter("NOT planned")

    @cached_property
    def late_members(self) -> DataFrame:
        """The eligible pairs to add to a plan that is already running for their product."""
        plan_tables = (self.members, self.headers)
        plan_matches = eligibility.find_late_join_plans(
            self.eligible_pairs,
            self.receipts,
            *plan_tables,
            self.store_groups,
            self.layout,
        )
        return eligibility.late_members(plan_matches)

    # Selection and timing

    @cached_property
    def unaligned_candidates(self) -> DataFrame:
        """The candidates, before their receipt dates are aligned by style."""
        return candidates.build_candidates(
            self.unplanned_receipts, self.products, self.inputs.classes
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """The candidates, with receipt dates aligned across each style's colours."""
        self.keep("unaligned_candidates")
        return candidates.align_style_receipts(self.unaligned_candidates)

    @cached_property
    def candidate_log(self) -> DataFrame:
        """The merchandise categories present among the candidates."""
        return candidates.build_candidate_log(self.unaligned_candidates)

    @cached_property
    def recent_markdown_lines(self) -> DataFrame:
        """Last week's external markdown lines, per cluster group."""
        price_changes = self.inputs.table("price_changes")
        return markdowns.recent_markdown_lines(
            price_changes, self.store_groups, self.run_date
        )

    @cached_property
    def marked_down(self) -> DataFrame:
        """The products and cluster groups affected by `recent_markdown_lines`."""
        return markdowns.get_marked_down_products(
            self.recent_markdown_lines, self.inputs.skus
        )

    @cached_property
    def flagged_candidates(self) -> DataFrame:
        """The candidates, flagged if they were recently marked down."""
        return markdowns.flag_recent_markdown(self.candidates, self.marked_down)

    @cached_property
    def style_stock(self) -> DataFrame:
        """Warehouse stock per style, loose and in packs."""
        return supply.style_stock(self.inputs.table("supply_lines"), self.inputs.skus)

    @cached_property
    def blocked_styles(self) -> DataFrame:
        """The styles blocked by the warehouse stock threshold."""
        return supply.find_stock_blocked_styles(
            self.style_stock, self.settings.stock_threshold
        )

    @cached_property
    def style_supply(self) -> DataFrame:
        """The styles that have open orders or excess stock."""
        orders = supply.aggregate_style_orders(
            self.inputs.table("supply_lines"),
            locations.filter_warehouses(self.inputs.stores),
            self.cluster_groups,
        )
        return supply.style_supply(orders, self.blocked_styles)

    @cached_property
    def gated_matches(self) -> DataFrame:
        """One row per candidate and matching timing rule, with the result of the supply checks.

        Markdowns are joined using the candidates' existing bucketing, and supply is joined to the
        style-level receipts. The candidates are therefore shuffled out of their buckets only once,
        and are repartitioned by product before the join with the rules fans them out.
        """
        self.keep_side_by_side("unaligned_candidates", "style_supply")
        unaligned_df = self.unaligned_candidates
        styles = supply.with_supply(
            candidates.aggregate_style_receipts(unaligned_df), self.style_supply
        )
        flagged_df = markdowns.flag_recent_markdown(unaligned_df, self.marked_down)
        enriched_df = self.layout.by_product(
            candidates.align_style_receipts(flagged_df, styles)
        )
        matches = timing.match_parameters(enriched_df, self.active_parameters)
        return supply.apply_supply_checks(
            matches, self.settings, self.config.special_chain_id
        )

    @cached_property
    def passing_matches(self) -> DataFrame:
        """The matches that pass the supply checks."""
        return self.gated_matches.filter("passes")

    @cached_property
    def dated_products(self) -> DataFrame:
        """The best passing matches with raw start and end dates, including those not yet due."""
        return (
            timing.select_best_parameter(self.passing_matches)
            .transform(timing.plan_start_dates, self.run_date)
            .transform(timing.move_to_fab_flag, self.run_date)
            .transform(timing.plan_end_dates, self.run_date, self.config.max_plan_days)
        )

    @cached_property
    def due_products(self) -> DataFrame:
        """The due products, flagged for conflicts between overlapping cluster groups."""
        overlaps = locations.find_overlapping_groups(self.cluster_groups)
        return timing.flag_cluster_conflicts(
            self.dated_products.filter("due"), overlaps
        )

    @cached_property
    def kept_products(self) -> DataFrame:
        """The due products that remain after conflict resolution."""
        return self.due_products.filter("kept")

    # Assembly

    @cached_property
    def named_products(self) -> DataFrame:
        """`kept_products` with the name and published dates of their plan."""
        return assembly.plan_names(
            calendar.snap_to_approval_week(self.kept_products, self.inputs.calendar),
            locations.get_group_names(self.cluster_groups),
            calendar.get_run_week_label(self.inputs.calendar, self.run_date),
            self.run_date,
        )

    @cached_property
    def numbered_products(self) -> DataFrame:
        """`named_products` numbered within each plan, with the plan's size."""
        self.keep("kept_products")
        return assembly.number_plan_products(self.named_products)

    @cached_property
    def plan_products(self) -> DataFrame:
        """`numbered_products` with their plan name after oversized plans are split."""
        return assembly.split_oversize_plans(self.numbered_products, self.config.split)

    @cached_property
    def plans(self) -> DataFrame:
        """The new plans, before a pricing policy is assigned."""
        return assembly.plan_facts(self.plan_products)

    @cached_property
    def policies(self) -> DataFrame:
        """The pricing policies of the new plans."""
        return assembly.select_best_overrides(self.plans, self.overrides)

    @cached_property
    def periods(self) -> DataFrame:
        """The period strings of forced plans and recently marked-down plans."""
        delay_weeks = self.settings.delay_weeks
        fixed_periods = self.calendars.fixed_periods(delay_weeks)
        return assembly.build_plan_periods(
            self.plans, self.policies, self.inputs.calendar, delay_weeks, fixed_periods
        )

    @cached_property
    def new_headers(self) -> DataFrame:
        """The rows to append to the header table."""
        delay_weeks = self.settings.delay_weeks
        period_args = (
            self.inputs.calendar,
            delay_weeks,
            self.calendars.fixed_periods(delay_weeks),
        )
        return assembly.new_headers(
            self.plans, self.policies, *period_args, self.run_date
        )

    @cached_property
    def published_products(self) -> DataFrame:
        """The products of the plans for which a header is created."""
        return assembly.get_products_with_override(
            self.plan_products, self.policies, self.layout
        )

    @cached_property
    def new_members(self) -> DataFrame:
        """The rows to append to the member table."""
        expanded_df = assembly.expand_to_stores(
            self.published_products, self.eligible_pairs, self.store_groups, self.layout
        )
        return eligibility.build_new_members(expanded_df)
