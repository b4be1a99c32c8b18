"""Transaction column names."""

ID = "txn_id"
LABEL = "fraud"
TIME = "time_s"
AMOUNT = "amount"
SPLIT = "split_name"
FOLD = "fold_no"

COMPONENTS = tuple(f"v{number}" for number in range(1, 29))
MEASURES = (*COMPONENTS, AMOUNT)
INPUTS = (TIME, *MEASURES)
NON_NEGATIVE = (TIME, AMOUNT)
CATEGORIES = ("merchant_id", "channel", "card_type")

# Maps each input column to its field name in CSV headers and JSON requests.
EXTERNAL_NAMES = {
    TIME: "Time",
    **{name: name.upper() for name in COMPONENTS},
    AMOUNT: "Amount",
}

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict/batch"
