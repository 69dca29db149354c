SELECT l.vbeln, l.posnr, l.vgbel, l.vgpos, l.lfimg
FROM lips AS l JOIN likp AS k ON l.vbeln = k.vbeln
