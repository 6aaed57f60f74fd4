"""Fixed lookup data of the click model: French carrier codes and interest codes."""

# Mobile country code prefix of France, as it appears in the ``network`` field (MCC-MNC).
FRENCH_MCC_PREFIX = "208-"

# Mobile network codes (the text after "208-") of the four French carriers.
# Codes are matched as exact text, so "1" and "01" are listed separately.
FRENCH_CARRIER_CODES = {
    "orange": ["1", "01", "2", "02", "91", "95"],
    "sfr": ["9", "09", "10", "11", "13"],
    "bouygues": ["20", "21"],
    "free": ["15", "16"],
}

# The 157 interest (content taxonomy) codes that get a 0/1 flag column, in
# natural order: parent number, then child number.
INTEREST_VOCABULARY = [
    "IAB1", "IAB1-1", "IAB1-2", "IAB1-4", "IAB1-5", "IAB1-6", "IAB1-7", "IAB2", "IAB2-1", "IAB2-3",
    "IAB2-4", "IAB2-5", "IAB2-15", "IAB2-17", "IAB2-21", "IAB2-22", "IAB3", "IAB3-1", "IAB3-11",
    "IAB3-12", "IAB4", "IAB4-5", "IAB4-9", "IAB5", "IAB6", "IAB6-2", "IAB6-5", "IAB6-7", "IAB7",
    "IAB7-1", "IAB7-19", "IAB7-30", "IAB7-31", "IAB7-32", "IAB7-34", "IAB7-36", "IAB7-37",
    "IAB7-39", "IAB7-44", "IAB7-45", "IAB8", "IAB8-5", "IAB8-7", "IAB8-8", "IAB8-9", "IAB9",
    "IAB9-1", "IAB9-2", "IAB9-3", "IAB9-4", "IAB9-5", "IAB9-6", "IAB9-7", "IAB9-8", "IAB9-10",
    "IAB9-11", "IAB9-12", "IAB9-13", "IAB9-14", "IAB9-15", "IAB9-16", "IAB9-17", "IAB9-18",
    "IAB9-19", "IAB9-20", "IAB9-21", "IAB9-22", "IAB9-23", "IAB9-24", "IAB9-25", "IAB9-26",
    "IAB9-27", "IAB9-28", "IAB9-29", "IAB9-30", "IAB9-31", "IAB10", "IAB10-2", "IAB10-7", "IAB11",
    "IAB11-2", "IAB11-4", "IAB12", "IAB12-1", "IAB12-2", "IAB12-3", "IAB13", "IAB13-3", "IAB13-9",
    "IAB14", "IAB14-1", "IAB14-3", "IAB14-6", "IAB14-7", "IAB15", "IAB15-1", "IAB15-4", "IAB15-6",
    "IAB15-8", "IAB15-10", "IAB16", "IAB16-3", "IAB16-5", "IAB17", "IAB17-1", "IAB17-2", "IAB17-3",
    "IAB17-4", "IAB17-8", "IAB17-9", "IAB17-11", "IAB17-12", "IAB17-15", "IAB17-16", "IAB17-17",
    "IAB17-25", "IAB17-26", "IAB17-27", "IAB17-28", "IAB17-29", "IAB17-30", "IAB17-35", "IAB17-36",
    "IAB17-37", "IAB17-38", "IAB17-39", "IAB17-40", "IAB17-41", "IAB17-44", "IAB18", "IAB18-1",
    "IAB18-3", "IAB18-4", "IAB18-5", "IAB18-6", "IAB19", "IAB19-1", "IAB19-2", "IAB19-4",
    "IAB19-5", "IAB19-6", "IAB19-14", "IAB19-16", "IAB19-18", "IAB19-24", "IAB19-28", "IAB19-29",
    "IAB20", "IAB20-18", "IAB21", "IAB22", "IAB22-3", "IAB23", "IAB23-4", "IAB24", "IAB25",
    "IAB26",
]

# Default cleaning and model constants.
DEFAULT_MIN_COUNT = 100_000       # a category value needs this many rows to keep its own name
CLICK_WEIGHT_RATIO = 0.985        # weight of a click row; other rows get 1 - ratio
SPLIT_SEED = 11                   # seed of the 80/20 holdout split
TRAIN_SHARE = 0.8
LR_REG_PARAM = 0.0275             # L2 strength of the main logistic model
LR_THRESHOLD = 0.4955             # click when the probability is above this
LR_MAX_ITER = 1000
SCALED_LR_REG_PARAM = 0.3         # L2 strength of the standardised-index logistic model

# Event times.
MILLISECONDS_FROM = 100_000_000_000   # larger event times are milliseconds, not seconds
FIRST_SECOND = -62_135_596_800        # 0001-01-01 00:00:00 UTC in epoch seconds
LAST_SECOND = 253_402_300_799         # 9999-12-31 23:59:59 UTC
