"""Rules, code lists and weights used across the pipeline.

Every value that decides a result lives here, in frozen dataclasses, so a
job can be re-run with a different preset without touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LedgerRules:
    """Row flags of the cleaned ledger."""

    # Night for the monthly timeline: hour >= night_from or hour < night_until.
    night_from: int = 22
    night_until: int = 6
    # Channel codes counted as UPI and as cash (after trim and upper-case).
    upi_channels: tuple[str, ...] = ("UPI", "UPC", "UPD")
    cash_channels: tuple[str, ...] = ("ATM", "CDM", "CRM", "CASH")
    # ATM deposit channel codes that count as a cash deposit at a machine.
    atm_deposit_codes: tuple[str, ...] = ("CDM", "CRM")
    clt_cash_sub_type: str = "CLT_CASH"
    ci_part_type: str = "CI"
    round_divisor: int = 100
    # Credits in this inclusive range are structuring-size.
    structuring_low: float = 180000.0
    structuring_high: float = 200000.0
    # Balances below this count as near zero.
    near_zero_balance: float = 500.0
    # A balance is a mismatch when it misses prev + signed amount by more than this.
    balance_tolerance: float = 1.0


# Channel codes by group, and the risk code of each group.
CHANNEL_GROUPS: dict[str, tuple[str, ...]] = {
    "digital": ("UPC", "UPD", "IPM", "NTD", "END", "OPI", "PCA", "MCR", "MAC"),
    "transfer": ("FTD", "FTC", "P2A", "IFD", "IFC", "ETD", "CTC", "SID", "IAD"),
    "auto": ("STD", "STC", "APD", "TPD", "TPC", "MAD", "RCD"),
    "cash": ("ATW", "CSD", "OCD", "NWD", "SCW", "CHQ", "CHD"),
    "return": ("RTD", "CCL", "ASD"),
}
CHANNEL_GROUP_RISK: dict[str, int] = {
    "digital": 0,
    "auto": 1,
    "transfer": 2,
    "return": 3,
    "cash": 4,
    "no_txn": 5,
    "other": 2,
}

# Ordinal codes of account and branch categories (position = code).
ORDINAL_CODES: dict[str, tuple[str, ...]] = {
    "account_status": ("active", "frozen"),
    "product_family": ("S", "K", "O"),
    "branch_type": ("urban", "semi-urban", "rural"),
    "scheme_code": ("REGULAR", "PMJDY", "PMSBY", "PMJJBY", "APY", "SCSS", "SSA"),
}

# Y/N flag columns of the account table and of the customer tables.
ACCOUNT_YES_NO = ("nomination_flag", "cheque_allowed", "cheque_availed", "kyc_compliant", "rural_branch")
CUSTOMER_YES_NO = (
    "pan_available",
    "passport_available",
    "mobile_banking_flag",
    "internet_banking_flag",
    "atm_card_flag",
    "demat_flag",
    "credit_card_flag",
    "fastag_flag",
    "joint_account_flag",
    "nri_flag",
)


# Month-score weights of the detection jobs (feature -> weight).
WEIGHTS_FULL: tuple[tuple[str, float], ...] = (
    ("monthly_passthrough_ratio", 3.0),
    ("monthly_structuring_count", 2.5),
    ("monthly_credit_debit_ratio", 2.0),
    ("monthly_night_txn_ratio", 1.5),
    ("ip_change_count", 1.5),
    ("near_zero_balance_count", 1.5),
    ("atm_deposit_frac", 1.5),
    ("clt_cash_ratio", 1.5),
    ("monthly_round_ratio", 1.0),
    ("monthly_txn_count", 1.0),
    ("monthly_total_amount", 1.0),
    ("balance_volatility", 1.0),
    ("monthly_unique_cp", 0.8),
    ("unique_ip_count", 0.8),
)
# The first detection variant scores without the two 0.8-weight features.
WEIGHTS_BASIC: tuple[tuple[str, float], ...] = WEIGHTS_FULL[:12]


@dataclass(frozen=True)
class DetectionPreset:
    """One variant of suspicious-window detection."""

    weights: tuple[tuple[str, float], ...] = WEIGHTS_FULL
    # "robust" = median and IQR; "mean" = mean and sample standard deviation.
    centre: str = "robust"
    score_places: int | None = 6
    z_places: int | None = 4
    z_cap: float | None = 20.0
    baseline_months: int = 3
    z_threshold: float = 2.0
    mule_threshold: float = 0.5
    min_scale: float = 1e-9
    mad_factor: float = 1.4826


ROBUST = DetectionPreset()
ZSCORE = DetectionPreset(centre="mean", z_cap=None)
BASIC = DetectionPreset(weights=WEIGHTS_BASIC, centre="mean", score_places=None, z_places=None, z_cap=None)


@dataclass(frozen=True)
class BoostingPreset:
    """Boosted-tree settings of the main mule classifier."""

    max_rounds: int = 1000
    learning_rate: float = 0.05
    max_depth: int = 6  # about 63 leaves when grown by depth
    min_rows_per_leaf: int = 20
    row_sampling: float = 0.8
    column_sampling: str = "0.8"
    patience: int = 50
    seed: int = 42
    max_bins: int = 64


@dataclass(frozen=True)
class ForestPreset:
    trees: int = 300
    max_depth: int = 15
    min_rows_per_leaf: int = 2
    seed: int = 42
