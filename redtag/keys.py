"""Key columns for the planning entities."""

PLAN_KEYS = ("mdo_plan_nm",)
PRODUCT_KEYS = ("style", "colour")
PRODUCT_STORE_KEYS = (*PRODUCT_KEYS, "store")
PRODUCT_GROUP_KEYS = (*PRODUCT_KEYS, "cluster_group_id")

# The price optimizer's store and product ids. A "pair" has both these ids and the business keys.
GEO_PROD = ("geo_id", "prod_id")
PAIR_KEYS = (*GEO_PROD, *PRODUCT_STORE_KEYS)

# A plan group combines classes; both columns are null for merchandise outside any plan group.
PLAN_GROUP_KEYS = ("mdo_uda", "mdo_value")
CANDIDATE_KEYS = (*PRODUCT_GROUP_KEYS, *PLAN_GROUP_KEYS)

# Every product has one merchandise type and season, so slices can be planned independently.
SLICE_KEYS = ("merch_type", "season_code")
HIERARCHY_KEYS = ("chain_id", "group_no", "dept", "class")

OVERRIDE_KEYS = ("season_code", *HIERARCHY_KEYS, *PLAN_GROUP_KEYS)
PARAMETER_KEYS = (
    "season_code",
    "chain_id",
    "group_no",
    "cluster_group_id",
    "dept",
    "class",
    *PLAN_GROUP_KEYS,
)
