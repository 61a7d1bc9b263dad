"""Fixed business values used by the taggers and scorers.

Every list, weight and threshold here is a default: the operators take them
as parameters, so a team can change a rule without touching the code that
applies it.  Chinese literals are data values (category names, tag labels)
and must stay exactly as written.
"""

from __future__ import annotations

# Product categories whose events count toward the female, male and family
# gender scores.  Any other category counts toward the event total only.
FEMALE_CATEGORIES = ("女装", "女鞋", "美容护肤", "女士内衣", "饰品", "孕妇装", "童装")
MALE_CATEGORIES = ("男装", "男鞋", "运动服", "运动鞋", "网游装备", "电玩")
FAMILY_CATEGORIES = ("家居用品", "厨房电器", "生活电器", "儿童用品", "家庭保健")

# Gender event weights in tenths, matched case-sensitively; any other
# non-null event type (search included) weighs 1 tenth.
GENDER_EVENT_WEIGHT_TENTHS = {"purchase": 10, "cart": 6, "favorite": 4, "browse": 3}
GENDER_DEFAULT_WEIGHT_TENTHS = 1

# Engagement weights in hundredths, matched on the lower-cased event type;
# anything else (browse and null included) weighs 10 hundredths.
ENGAGEMENT_WEIGHT_HUNDREDTHS = {"purchase": 50, "cart": 30, "favorite": 20, "search": 15}
ENGAGEMENT_DEFAULT_WEIGHT_HUNDREDTHS = 10

# Age bands indexed by |java hash of user id| mod 6, and their fixed confidence.
AGE_BANDS = ("18-24", "25-29", "30-34", "35-39", "40-49", "50以上")
AGE_CONFIDENCE = 0.7
# The youngest age of each band, for ages that are known.
AGE_BAND_STARTS = (18, 25, 30, 35, 40, 50)

# BMI classes by upper bound (exclusive) on the unrounded BMI; above the last
# bound the class is obese.
BMI_CLASSES = ((18.5, "偏瘦"), (24.0, "正常"), (28.0, "偏胖"))
BMI_TOP_CLASS = "肥胖"

# Zodiac signs with their inclusive (month*100 + day) ranges, in calendar
# order from Capricorn, which wraps over the new year.
ZODIAC_SIGNS = (
    ("摩羯座", 1222, 119),
    ("水瓶座", 120, 218),
    ("双鱼座", 219, 320),
    ("白羊座", 321, 419),
    ("金牛座", 420, 520),
    ("双子座", 521, 621),
    ("巨蟹座", 622, 722),
    ("狮子座", 723, 822),
    ("处女座", 823, 922),
    ("天秤座", 923, 1023),
    ("天蝎座", 1024, 1122),
    ("射手座", 1123, 1221),
)
UNKNOWN_SIGN = "未知"

# Preset weights of the composite age score per dimension; other dimensions
# weigh 0 and nothing is renormalized.
AGE_SCORE_WEIGHTS = {
    "category": 0.3,
    "brand": 0.2,
    "price": 0.15,
    "time": 0.1,
    "search": 0.1,
    "social": 0.1,
    "device": 0.05,
}

# Trust per profile data source; readings from unlisted sources are skipped.
SOURCE_TRUST = {
    "device": 1.0,
    "verified": 0.9,
    "recent_shopping": 0.85,
    "historical_shopping": 0.7,
    "customer_service": 0.6,
}

# Keys of a behavior message payload, in payload (camelCase) spelling.
BEHAVIOR_PAYLOAD_KEYS = ("userId", "eventType", "category", "brand", "price", "timestamp")
PARSE_ERROR_USER = "parse_error"

# The eleven keys every device report line must carry.
DEVICE_KEYS = ("brand", "plat", "platv", "softv", "uname", "userkey", "datatype", "device", "ip", "net", "opa")
# Device fields nested under the log's "device" struct.
LOG_DEVICE_FIELDS = ("brand", "plat", "platv", "softv", "uname", "userkey", "device")
UNKNOWN_DEVICE_VALUE = "Unknown"
UNKNOWN_DEVICE_IP = "0.0.0.0"

# Defaults for an order whose buyer is not in the user dump, and for lines
# with no color or size.
DEFAULT_BUYER = {
    "user_id": "default_user",
    "user_name": "匿名用户",
    "phone_number": "00000000000",
    "shipping_address": "未知地址",
}
DEFAULT_COLOR = "/"
DEFAULT_SIZE = "均码"

# Export limits of the order detail table, in characters.
EXPORT_TEXT_LIMIT = 255
EXPORT_RECOMMENDATIONS_LIMIT = 1000

# Epoch values below this are seconds; others are milliseconds.
EPOCH_SECONDS_BELOW = 1e11

# Key-value serving layout: one hash per user.
KV_KEY_PREFIX = "user:tag:"
TAG_VERSION = 1

# Words that are masked in comments unless a list of its own is given.
SCREENED_WORDS = ("起球", "色差", "一般", "面料一般", "late")
