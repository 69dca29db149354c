SELECT rsnum, rspos, werks, matnr, bdart, bdter, bdmng, enmng, lgort, aufnr, plnum, xloek, kzear FROM resb
