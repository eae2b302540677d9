"""Fixed vocabulary of the trade-journal engine.

Every value here is part of the journal format or of the scoring rules that
traders and reports rely on, so it is stated once, plainly, and imported
everywhere else.
"""

from __future__ import annotations

import datetime as _dt

# The 31 journal template headers, left to right, as a trader's workbook has them.
TEMPLATE_HEADERS = [
    "Symbol",
    "Type",
    "Open Date",
    "Open",
    "Closed Date",
    "Closed",
    "TP",
    "SL",
    "Lots",
    "Commission",
    "Profit",
    "R/R",
    "%RR",
    "Session",
    "Consumed Time in Trade",
    "Short Review",
    "Long Review",
    "Have you stick to your plan?",
    "Have you move your Stop/TP",
    "Do you think that your entry is okay?",
    "Do you think that your stop-loss is okay?",
    "Do you think that your TP is okay?",
    "Poor Risk/Reward Trade",
    "Entered Too Soon",
    "Entered Too Late",
    "Exited Too Soon",
    "Exited Too Late",
    "Traded not in Trading Plan",
    "Incorrect Stop Placement",
    "Wrong Position Size",
    "Didn't Take Planned Trade",
]

# Our snake_case column for each template header, in the same order.
JOURNAL_COLUMNS = [
    "symbol",
    "side",
    "open_time",
    "entry_price",
    "close_time",
    "exit_price",
    "target_price",
    "stop_price",
    "lots",
    "commission",
    "profit",
    "r_multiple",
    "risk_pct",
    "session",
    "duration_min",
    "short_review",
    "long_review",
    "stuck_to_plan",
    "moved_stop_or_target",
    "entry_ok",
    "stop_ok",
    "target_ok",
    "poor_risk_reward",
    "entered_too_soon",
    "entered_too_late",
    "exited_too_soon",
    "exited_too_late",
    "off_plan_trade",
    "incorrect_stop",
    "wrong_position_size",
    "missed_planned_trade",
]

HEADER_TO_COLUMN = dict(zip(TEMPLATE_HEADERS, JOURNAL_COLUMNS))

# The 14 self-assessment labels of a journal line.
LABELS = JOURNAL_COLUMNS[17:]
LABEL_SOURCES = [f"{label}_source" for label in LABELS]

# Labels that the text rules may fill when the trader left them blank.
RULE_LABELS = [
    "entered_too_soon",
    "entered_too_late",
    "exited_too_soon",
    "exited_too_late",
    "off_plan_trade",
    "incorrect_stop",
    "missed_planned_trade",
]

# Price and money cells, parsed with a comma read as a decimal point.
MONEY_COLUMNS = [
    "entry_price",
    "exit_price",
    "target_price",
    "stop_price",
    "lots",
    "commission",
    "profit",
    "r_multiple",
    "risk_pct",
]

# Numbers the rule-based path parses plainly (no comma repair), in its order.
HEURISTIC_NUMBERS = [
    "entry_price",
    "exit_price",
    "stop_price",
    "target_price",
    "profit",
    "lots",
    "commission",
    "r_multiple",
    "risk_pct",
    "duration_min",
]

# Default text rules: already-normalised regular expressions per rule label.
# Every pattern is bounded by word boundaries except "bias.*tersine".
TEXT_RULES = {
    "entered_too_soon": [
        r"\bfomo\b",
        r"\bisleme atlamak\b",
        r"\bhicbir sey yokken\b",
        r"\bhicbir yapi yokken\b",
        r"\bbir yapi yok\b",
        r"\bhicbir sey yok\b",
        r"\byapisi yok\b",
        r"\byapisi olusmamis\b",
        r"\bdirekt girilmesi yanlis\b",
        r"\basilmadan\b",
    ],
    "entered_too_late": [
        r"\bgec kalinmis\b",
        r"\bgec giris\b",
        r"\bis bitmesine ragmen\b",
        r"\bcok gec\b",
    ],
    "exited_too_soon": [
        r"\bhemen kapatilmis\b",
        r"\bpanik.*kapat\b",
        r"\bislemde kalamiyorsun\b",
        r"\boynamasaydim hedef.*gidecekti\b",
        r"\bhedefine kadar tutulmaliydi\b",
    ],
    "exited_too_late": [
        r"\bcok gec kapat\b",
        r"\bgec kapat\b",
        r"\bgec cikis\b",
        r"\bcikis gec\b",
    ],
    "off_plan_trade": [
        r"\bdurtusel\b",
        r"\bfiyat okunmamis\b",
        r"\byanlis islem\b",
        r"\bbiasima uymayip\b",
        r"bias.*tersine",
        r"\bplansiz\b",
        r"\bplan disi\b",
    ],
    "incorrect_stop": [
        r"\bstop yanlis\b",
        r"\byanlis yere stop\b",
        r"\bstopunla oynuyor\b",
        r"\bstop placement yanlis\b",
        r"\bstop kotu\b",
    ],
    "missed_planned_trade": [
        r"\bplanima sadik kalmadim\b",
        r"\bhedefime gidecekti\b",
        r"\bkacirdim\b",
        r"\balmadim\b",
        r"\bislemi almadim\b",
        r"\bplanned trade almadim\b",
    ],
}

# Turkish letters that survive accent stripping, and their ASCII folding.
TURKISH_FOLD_FROM = "ışçğöü"
TURKISH_FOLD_TO = "iscgou"

# Session bands by open hour, [start, end), from the clock-change date on.
# Before that date every band starts and ends one hour earlier.
SESSION_CUTOVER = _dt.date(2025, 11, 2)
SESSION_BANDS = [
    (10, 13, "LOCKZ"),
    (13, 16, "London Launch"),
    (16, 18, "NYKZ"),
    (18, 20, "LCKZ"),
]
SESSION_RENAMES = {"Interval - 2": "London Launch"}
SESSION_MISSING = "Other"

# Label tokens, matched exactly (case and spacing matter).
TRUE_TOKENS = ["True", "TRUE"]
FALSE_TOKENS = ["False", "FALSE"]
YES_TOKENS = ["Yes", "YES", "yes"]
NO_TOKENS = ["No", "NO", "no"]

# Behavioural pressure weights: short gap, busy day, loss streak, negative day.
PRESSURE_WEIGHTS = (0.30, 0.25, 0.25, 0.20)

# Anomaly model settings.
TREE_COUNT = 300
MAX_SAMPLES = 256
CONTAMINATION = 0.12
SEED = 42
MIN_TRADES = 2
CONTAMINATION_LEVELS = [0.05, 0.08, 0.10, 0.12, 0.15, 0.20]

CATEGORICAL_FEATURES = ["symbol", "side", "session"]

# Pre-trade ("live") numeric features, in model order.
LIVE_FEATURES = [
    "gap_min",
    "symbol_gap_min",
    "risk_pct",
    "risk_change",
    "prev_win_streak",
    "prev_loss_streak",
    "trade_count_today_before_trade",
    "session_trade_count_before_trade",
    "cum_pnl_today_before_trade",
    "rolling_winrate_5",
    "rolling_avg_interval_5",
    "risk_vs_rolling_avg",
    "short_interval_flag",
    "high_frequency_before_flag",
    "prev_loss_streak_scaled",
    "negative_day_flag",
    "behavioral_pressure_score",
]

LABEL_FEATURES = [f"label_{label}" for label in LABELS]

# Completed-trade ("post_trade") features: live ones, then these, in model order.
POST_TRADE_EXTRA = [
    "duration_min",
    "captured_ratio",
    "distance_to_tp_ratio",
    "premature_exit_flag",
    "poor_rr_flag",
    "oversized_risk_flag",
    "undersized_risk_flag",
    "risk_jump_flag",
    "rapid_reentry_flag",
    "behavior_label_available_count",
    "behavior_label_mean",
] + LABEL_FEATURES

POST_TRADE_FEATURES = LIVE_FEATURES + POST_TRADE_EXTRA

FEATURE_SETS = {"post_trade": POST_TRADE_FEATURES, "live": LIVE_FEATURES}

# Feature subsets refitted by the ablation report.
BASIC_TRADE_CONTEXT = [
    "gap_min",
    "symbol_gap_min",
    "risk_pct",
    "r_multiple",
    "trade_count_today_before_trade",
]
BEHAVIOR_CONTEXT = BASIC_TRADE_CONTEXT + [f for f in LIVE_FEATURES if f not in BASIC_TRADE_CONTEXT]
POST_TRADE_FULL = BEHAVIOR_CONTEXT + [f for f in POST_TRADE_FEATURES if f not in BEHAVIOR_CONTEXT]

ABLATION_VARIANTS = {
    "basic_trade_context": BASIC_TRADE_CONTEXT,
    "behavior_context": BEHAVIOR_CONTEXT,
    "post_trade_full": POST_TRADE_FULL,
}

# Fixed explanatory texts of the validation reports.
ABLATION_PURPOSES = {
    "basic_trade_context": "Baseline using simple trade context without richer behavioral signals.",
    "behavior_context": "Shows the effect of streak, risk change, frequency, and daily PnL context.",
    "post_trade_full": "Full post-trade model including completed-trade behavior and neutral journal label features.",
}
TEMPORAL_NOTE = "Temporal validation checks whether later trades are flagged at a plausible rate."
CONTAMINATION_NOTE = (
    "Contamination changes the alert threshold; it should not be treated as true anomaly percentage."
)

# Alert thresholds on drift score and pressure.
HIGH_RISK_SCORE = 0.75
HIGH_RISK_PRESSURE = 0.65
CAUTION_SCORE = 0.60

# Reasons behind an assessment, in report order.
REASON_TEXTS = {
    "short_interval": "short interval between trades",
    "high_frequency_before": "high trade frequency before this trade",
    "risk_jump": "sudden risk increase",
    "premature_exit": "possible premature exit",
    "poor_rr": "low risk/reward",
    "oversized": "oversized risk",
    "undersized": "undersized risk",
    "negative_day": "negative realized PnL before trade",
    "win_streak_risk": "risk increase after winning streak",
    "post_trade_signal": "post-trade anomaly signal",
    "live_signal": "live anomaly signal",
    "none": "no strong anomaly signal",
}

# Advice texts, in rule order.
ADVICE_TEXTS = {
    "stop_for_today": "Do not open a new trade today unless a very strong planned setup appears.",
    "no_risk_after_wins": "Avoid increasing risk after winning trades; keep risk at the planned level.",
    "pause": "Pause before the next trade and reduce risk if trading continues.",
    "planned_only": "Trade only planned setups and avoid increasing position size.",
    "stable": "Behavior looks stable; risk may stay at the planned level.",
    "normal": "Normal trading conditions; follow the plan.",
}

# Plain-language warnings of the rule-based proxies, in order.
PROXY_WARNINGS = {
    "short_duration": "Very short trade duration may indicate impulsive execution.",
    "low_rr": "Realized risk/reward is low, which may indicate poor trade management.",
    "loss": "The trade ended with a loss, increasing behavioral risk context.",
    "no_review": "No journal review was written, reducing behavioral self-reflection evidence.",
    "zero_risk": "Risk distance is zero or invalid, which indicates poor risk definition.",
    "none": "No strong behavioral warning proxy was detected for this trade.",
}

# Rule-based score weights and label bands.
HEURISTIC_NORMAL_MAX = 0.35
HEURISTIC_WARNING_MAX = 0.65

MODEL_VERSION = "v1"
