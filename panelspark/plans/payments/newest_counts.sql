-- uses: identified_fetches
SELECT id_municipio, anomes, qt_pagadorpf, fetched_at
FROM identified_fetches
QUALIFY row_number() OVER (PARTITION BY id_municipio, anomes ORDER BY fetched_at DESC, qt_pagadorpf DESC NULLS LAST) = 1
