WITH {{open_lines}}
SELECT rsnum, rspos, werks, matnr, bdart, bdter, bdmng, enmng FROM open_lines
