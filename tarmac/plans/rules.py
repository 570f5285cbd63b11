"""Decoding rules of the airline warehouse. Labels are exact."""

# Engine type code -> label; any other code, and NULL, is Unknown.
ENGINE_TYPES = {
    0: "None", 1: "Reciprocating", 2: "Turbo-prop", 3: "Turbo-shaft", 4: "Turbo-jet",
    5: "Turbo-fan", 6: "Ramjet", 7: "2 Cycle", 8: "4 Cycle", 10: "Electric", 11: "Rotary",
}

# Registry weight class -> label; anything else is Unknown.
WEIGHT_CLASSES = {
    "CLASS 1": "Up to 12,499 lbs",
    "CLASS 2": "12,500 - 19,999 lbs",
    "CLASS 3": "20,000+ lbs",
    "CLASS 4": "UAV up to 55 lbs",
}

# Build-year classes: before 1970, then inclusive upper bounds; later years are Next-Gen.
YEAR_BUILT_BANDS = (
    (1970, "Old (Pre-1970)"),
    (1999, "Legacy (1970-1999)"),
    (2015, "Modern (2000-2015)"),
)
YEAR_BUILT_TOP = "Next-Gen (2016+)"

# Seat-count classes by inclusive upper bound; NULL or 0 seats is Unknown.
SEAT_BANDS = (
    (3, "Ultra Light (1-3 seats)"),
    (20, "Light (4-20 seats)"),
    (100, "Regional (21-100 seats)"),
    (250, "Narrowbody (100-250 seats)"),
    (400, "Widebody (250-400 seats)"),
)
SEAT_TOP = "Jumbo Jet (400+ seats)"

# Cancellation reason code -> description; NULL is Not Cancelled, other codes Unknown.
CANCELLATION_REASONS = {"A": "Airline", "B": "Weather", "C": "National Air System", "D": "Security"}
NOT_CANCELLED_LABEL = "Not Cancelled"
NOT_CANCELLED_TOKEN = "NOT_CANCELLED"

# Carrier type by exact full carrier name; any other name is Other.
CARRIER_TYPES = (
    ("Low-Cost Carrier (LCC)", ("Southwest Airlines Co.", "JetBlue Airways", "Spirit Air Lines",
                                "Frontier Airlines Inc.", "Virgin America")),
    ("Legacy Carrier", ("Delta Air Lines Inc.", "American Airlines Inc.", "United Air Lines Inc.",
                        "US Airways Inc.")),
    ("Regional Carrier", ("Skywest Airlines Inc.", "Atlantic Southeast Airlines",
                          "American Eagle Airlines Inc.")),
    ("Major Carrier", ("Hawaiian Airlines Inc.", "Alaska Airlines Inc.")),
)
CARRIER_OTHER = "Other"

# Season by month number; other months are Autumn.
SEASONS = (("Winter", (12, 1, 2)), ("Spring", (3, 4, 5)), ("Summer", (6, 7, 8)))
SEASON_OTHER = "Autumn"

# Time of day by scheduled hour; other hours (including 24) are Night.
TIME_CATEGORIES = (
    ("Morning", tuple(range(5, 12))),
    ("Afternoon", tuple(range(12, 17))),
    ("Evening", tuple(range(17, 21))),
)
TIME_OTHER = "Night"

# Placeholder registrations of the open aircraft database that are not aircraft.
PLACEHOLDER_REGISTRATIONS = ("NSERV", "NGND", "NTWR")

UNKNOWN_CODE = "UNKNOWN"
UNKNOWN_TEXT = "Unknown"

# Arrival delay (minutes) from which a flight counts as delayed and causes are recorded.
DELAY_THRESHOLD = 15

# Valid build years of a dimension aircraft, inclusive.
YEAR_BUILT_RANGE = (1900, 2024)
