-- One request per zone, with the city's UTF-8 bytes percent-encoded except letters, digits and _ . - ~ /.
SELECT id, city,
       'https://weather.example.com/' || replace(url_encode(city), '%2F', '/') || '?format=j1' AS url
FROM zones
