"""Fixed vocabularies of the listing site.  List order is match priority."""

# City districts, in the priority order used when an address names several.
DISTRICTS = (
    "黄浦区", "徐汇区", "静安区", "闸北区", "杨浦区", "宝山区", "浦东新区",
    "松江区", "奉贤区", "卢湾区", "长宁区", "普陀区", "虹口区", "闵行区",
    "嘉定区", "金山区", "青浦区", "崇明县",
)

# Event types of the listing site, in match priority order.
TYPES = (
    "music", "drama", "salon", "party", "film",
    "exhibition", "commonweal", "travel", "sports", "others",
)

# Sentinels for values that could not be determined.
UNKNOWN_DISTRICT = "未知"
UNKNOWN_TYPE = "unknown type"

# Class attribute of the list container on a listing page.
CONTAINER_CLASS = "events-list events-list-pic100 events-list-psmall"
# Class token that marks one event entry.
ENTRY_CLASS = "list-entry"

# Suffixes of the two count texts of an entry ("12人参加", "3人感兴趣").
JOIN_SUFFIX = "人参加"
INTEREST_SUFFIX = "人感兴趣"

# Listing URL of one page of one day's list of one type.
LISTING_URL_PREFIX = "https://city.example.org/events/"

# Page step of a listing.
PAGE_SIZE = 10
