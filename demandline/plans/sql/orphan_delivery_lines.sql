SELECT l.vbeln, l.posnr, l.vgbel, l.vgpos, l.lfimg
FROM lips AS l
WHERE NOT EXISTS (SELECT 1 FROM likp AS k WHERE k.vbeln = l.vbeln)
