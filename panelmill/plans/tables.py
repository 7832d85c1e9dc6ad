"""Names of tables that are shared across jobs or consumed by a model."""

OBSERVATIONS = "raw/observations"
OBSERVATION_PANEL = "raw/observation_panel"
EXPORT_CELLS = "raw/export_cells"
FOLDER_CELLS = "raw/folder_cells"
SERIES_LEVELS = "raw/series_levels"
CLASSIFICATIONS = "raw/classifications"

REJECTIONS = "quarantine/all"
KEYLESS_ROWS = "quarantine/keyless_rows"
REJECTED_LINES = "quarantine/export_lines"
REJECTED_RECORDS = "quarantine/folder_records"
REJECTED_SERIES_WORKBOOKS = "quarantine/series_workbooks"
REJECTED_SECTOR_WORKBOOKS = "quarantine/sector_workbooks"

PRICES = "cleaned/prices"
METRICS = "cleaned/metrics"
MARKET_SERIES = "cleaned/market_series"
SERIES_NAMES = "cleaned/series_names"
SECTORS = "cleaned/sectors"
SECTOR_HISTORY = "cleaned/sector_history"

RETURNS = "features/returns"
DAILY_METRICS = "features/daily_metrics"
SERIES_RETURNS = "features/series_returns"
RANKS = "features/cross_section_ranks"
RATIOS = {"fcf_divida": "features/fcf_to_debt", "fcf_yield": "features/fcf_yield"}

X_TS = "final/x_ts"
X_TS_YEARS = "final/x_ts_years"
X_TS_RETURNS = "final/x_ts_returns"
X_TS_FUNDAMENTALS = "final/x_ts_fundamentals"
X_TS_MACRO = "final/x_ts_macro"
X_STATIC = "final/x_static"
X_STATIC_CATEGORIES = "final/x_static_categories"
FINAL_PRICES = "final/prices"
MANIFEST = "final/manifest"
SAMPLES = "final/samples"
WINDOWS = "final/windows"

POINT_IN_TIME_X_TS = "point_in_time/x_ts"
POINT_IN_TIME_MANIFEST = "point_in_time/manifest"
POINT_IN_TIME_CHANGES = "reports/point_in_time_changes"

PROCESSED_FILES = "state/appended_files"
DELIVERY_LEDGER = "state/deliveries"
CARRIED_ROWS = "state/carried_rows"
PENDING_DELIVERIES = "state/unsettled_deliveries"
TRADING_DATES = "state/trading_dates"
PROCESSED_SERIES_FILES = "state/series_files"
SERIES_LEDGER = "state/series_levels"
SERIES_DATES = "state/series_dates"
RETURN_DIGESTS = "state/return_digests"
RETURN_LISTINGS = "state/return_listings"
RETURN_FILES = "state/return_files"
RETURN_FILE_CELLS = "state/return_file_cells"

UNIVERSE = "fitted/universe"
BOUNDS = "fitted/bounds"
SCALES = "fitted/scales"
COMPONENTS = "fitted/principal_components"
BASELINE_WEIGHTS = "fitted/baseline_weights"

BASELINE_ERRORS = "reports/baseline_errors"
VALIDATION = "reports/validation"
VALIDATION_RESULT = "reports/validation_verdict"

# Tables downstream of the stored feature matrix. They become stale when it is replaced.
MATRIX_DEPENDENTS = (
    X_TS_RETURNS,
    X_TS_FUNDAMENTALS,
    X_STATIC,
    X_STATIC_CATEGORIES,
    SAMPLES,
    WINDOWS,
    PROCESSED_FILES,
    DELIVERY_LEDGER,
    CARRIED_ROWS,
    PENDING_DELIVERIES,
    TRADING_DATES,
    PROCESSED_SERIES_FILES,
    SERIES_LEDGER,
    SERIES_DATES,
    SCALES,
    COMPONENTS,
    BASELINE_WEIGHTS,
    BASELINE_ERRORS,
    VALIDATION,
    VALIDATION_RESULT,
)
