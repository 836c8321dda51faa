-- Vegetarian and gluten-free by ingredient keywords (NULL ingredients pass).
SELECT code FROM food_catalog
WHERE ingredients_text IS NULL OR NOT len(list_filter(
  ['meat','fish','chicken','beef','pork','lamb','turkey','bacon','ham','salmon','tuna',
   'wheat','barley','rye','gluten','flour','bread','pasta'],
  lambda w: contains(lower(ingredients_text), w))) > 0
