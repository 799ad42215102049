SELECT weather_sk::BIGINT AS weather_sk, weather_type, weather_description
FROM (VALUES (1, 'onaangenaam', 'neerslag'),
             (2, 'aangenaam', '+15 C en de zon schijnt'),
             (3, 'neutraal', 'niet aangenaam noch onaangenaam'),
             (4, 'weertype onbekend', '')) classes(weather_sk, weather_type, weather_description)
