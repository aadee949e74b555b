-- The value rules that the other definitions share.
CREATE MACRO trimmed(_s) AS trim(_s, chr(32) || chr(9) || chr(13) || chr(10));
CREATE MACRO clean(_s) AS nullif(trimmed(_s), '');
CREATE MACRO either(_a, _b) AS coalesce(nullif(_a, ''), _b, '');

CREATE MACRO field(_s, _n) AS split_part(_s, '|', _n + 1);
CREATE MACRO part(_s, _n, _k) AS split_part(field(_s, _n), '^', _k);

CREATE MACRO offset_minutes(_s) AS list_transform(
    [regexp_extract(trimmed(_s), '([+-])(\d\d):?(\d\d)$', ['sign', 'hh', 'mm'])],
    lambda o: CASE
        WHEN o.sign = '' THEN 0
        WHEN o.mm < '60' AND o.hh || o.mm <= '1800' THEN (o.sign || '1')::INT * (o.hh::INT * 60 + o.mm::INT)
    END)[1];
CREATE MACRO from_digits(_s) AS CASE
    WHEN regexp_full_match(_s, '\d{8}(\d{4}(\d\d)?)?') AND left(_s, 4) <> '0000'
    THEN try_strptime(rpad(_s, 14, '0'), '%Y%m%d%H%M%S') END;
CREATE MACRO wall(_s, _form) AS CASE
    WHEN regexp_full_match(trimmed(_s), _form) AND offset_minutes(_s) IS NOT NULL
    THEN from_digits(regexp_replace(trimmed(_s), '[+-]\d\d:?\d\d$|\D', '', 'g')) END;
CREATE MACRO csv_wall(_s) AS wall(_s, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?');
CREATE MACRO hl7_wall(_s) AS wall(_s, '\d{8}|\d{14}([+-]\d{4})?');
CREATE MACRO ccda_wall(_s) AS coalesce(wall(_s, '(\d{8}|\d{12}|\d{14})(Z|[+-]\d{4})?'), csv_wall(_s));
CREATE MACRO csv_instant(_s) AS csv_wall(_s) - to_minutes(offset_minutes(_s));
CREATE MACRO hl7_instant(_s) AS hl7_wall(_s) - to_minutes(offset_minutes(_s));
CREATE MACRO ccda_instant(_s) AS ccda_wall(_s) - to_minutes(offset_minutes(_s));

CREATE MACRO decoded(_s) AS CASE WHEN NOT contains(_s, '&') THEN _s ELSE array_to_string(list_transform(
    regexp_extract_all(_s, '&#?\w+\x3b|[^&]+'),
    lambda piece: CASE
        WHEN piece LIKE '&#x%' THEN chr(('0' || piece[3:-2])::INT)
        WHEN piece LIKE '&#%' THEN chr(piece[3:-2]::INT)
        WHEN piece LIKE '&%' THEN MAP {'amp': '&', 'lt': '<', 'gt': '>', 'quot': '"', 'apos': ''''}[piece[2:-2]]
        ELSE piece
    END), '') END;

CREATE MACRO half_up(_a, _b, _unit) AS (2 * _a::HUGEINT * _unit + _b) // (2 * nullif(_b, 0));
