"""Word lists and thresholds whose values define the catalogue rules.

All keyword tests built from these lists are substring tests: ``nut`` matches
"peanut", ``ham`` matches "graham" and ``raw`` matches "strawberry".  They describe
text, not safety: no filter here is an allergy or diet guarantee.
"""

# Ingredient keywords each diet forbids (substring match on lower-cased ingredients).
DIET_KEYWORDS = {
    "vegan": ["milk", "eggs", "meat", "fish", "chicken", "beef", "pork", "dairy", "cheese",
              "butter", "cream", "whey", "casein", "gelatin", "honey"],
    "vegetarian": ["meat", "fish", "chicken", "beef", "pork", "lamb", "turkey", "bacon", "ham",
                   "salmon", "tuna"],
    "gluten-free": ["wheat", "barley", "rye", "gluten", "flour", "bread", "pasta"],
    "dairy-free": ["milk", "dairy", "cheese", "butter", "cream", "whey", "casein", "lactose"],
}

# Substrings behind the nine contains_* flags of the feature table.
FLAG_ALLERGENS = ["gluten", "milk", "eggs", "nuts", "peanuts", "soy", "fish", "shellfish", "sesame"]

# Allergen names and the substring detecting each, in output order.
DETECTED_ALLERGENS = [
    ("gluten", "gluten"), ("milk", "milk"), ("egg", "egg"), ("nut", "nut"),
    ("peanut", "peanut"), ("soy", "soy"), ("fish", "fish"), ("shellfish", "shellfish"),
    ("sesame", "sesame"), ("sulfite", "sulfite"), ("mustard", "mustard"),
    ("celery", "celery"), ("lupin", "lupin"),
]

# Target markets of the market filter.
TARGET_MARKETS = ["morocco", "egypt", "spain", "france", "united states"]

# Essential-column presets of require_fields.
ESSENTIAL_DEFAULT = ["product_name", "ingredients_text"]
ESSENTIAL_FULL = ["product_name", "image_url", "ingredients_text", "categories", "brands",
                  "nutriscore_score", "nutriscore_grade", "energy_100g", "fat_100g",
                  "sugars_100g", "proteins_100g", "salt_100g"]

# Fields counted by the completeness score.
COMPLETENESS_FIELDS = ["product_name", "brands", "main_category", "ingredients_text",
                       "nutriscore_grade", "energy_100g", "proteins_100g", "content_text"]

# Cooking words removed from recipe descriptions.
COOKING_WORDS = ["cook", "bake", "fry", "boil", "steam", "roast", "grill", "saute", "simmer",
                 "mix", "blend", "chop", "slice", "dice", "mince", "stir", "heat", "cool",
                 "recipe", "dish", "meal", "serve", "add", "remove", "pour", "cups", "tbsp",
                 "tsp", "minutes", "hours", "degrees", "temperature", "oven", "pan", "pot"]

# Food words optionally removed by the tokenizer.
FOOD_STOP_WORDS = ["water", "salt", "sugar", "contains", "may", "contain", "product", "food",
                   "ingredients", "natural", "artificial", "flavor", "flavour", "color",
                   "colour"]

# Spark's default English stop-word list (StopWordsRemover, 181 words), in its order.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot",
    "could", "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's",
    "where's", "who's", "why's", "would",
]

# Nutrients filled by median imputation and used by the nutrient unit vector, in order.
MEDIAN_NUTRIENTS = ["energy_100g", "proteins_100g", "carbohydrates_100g", "fat_100g",
                    "fiber_100g", "sugars_100g", "salt_100g"]

# Columns z-scored for the served similarity vectors.
SERVED_SCALE_COLUMNS = ["energy_100g", "fat_100g", "carbohydrates_100g", "proteins_100g",
                        "salt_100g", "nutriscore_score"]

# Packaging keywords of the packaging analysis.
ECO_PACKAGING = ["recycled", "recyclable", "cardboard", "paper", "glass"]
NON_ECO_PACKAGING = ["plastic", "polystyrene", "pvc"]

# Healthy-score limits giving 10 / 7 / 4 points (else 1); protein is a minimum.
HEALTHY_LIMITS = {
    "fat_100g": (3.0, 10.0, 20.0),
    "sugars_100g": (5.0, 15.0, 30.0),
    "salt_100g": (0.3, 1.0, 2.0),
}
HEALTHY_PROTEIN_MINIMUMS = (20.0, 10.0, 5.0)

# Nutri-Score thresholds: one point per threshold strictly exceeded.
NUTRISCORE_ENERGY_KJ = [335.0 * i for i in range(1, 11)]
NUTRISCORE_SUGARS = [4.5, 9.0, 13.5, 18.0, 22.5, 27.0, 31.0, 36.0, 40.0, 45.0]
NUTRISCORE_SATURATED_FAT = [float(i) for i in range(1, 11)]
NUTRISCORE_SODIUM_MG = [90.0 * i for i in range(1, 11)]
NUTRISCORE_FIBER = [0.9, 1.9, 2.8, 3.7, 4.7]
NUTRISCORE_PROTEIN = [1.6, 3.2, 4.8, 6.4, 8.0]

# Sustainability score keywords and countries.
ORGANIC_WORDS = ["organic", "bio", "natural"]
ECO_WORDS = ["eco", "sustainable", "green", "plant-based", "vegan"]
LOCAL_COUNTRY_TAGS = ["en:france", "en:germany", "en:spain", "en:italy", "en:belgium",
                      "en:netherlands", "en:portugal"]
PROCESSING_WORDS = ["fresh", "raw", "whole", "unprocessed"]
PACKAGING_PREFERENCES = {
    "minimal": ["bulk", "loose", "minimal"],
    "recyclable": ["recyclable", "cardboard", "glass"],
    "biodegradable": ["biodegradable", "compostable"],
}
DEFAULT_PACKAGING_WORDS = ["glass", "cardboard", "paper"]

# Eligibility words of the sustainable ranking.
ELIGIBLE_CATEGORY_WORDS = ["organic", "plant-based", "eco", "bio"]
ELIGIBLE_BRAND_WORDS = ["organic", "eco", "bio", "natural"]
