"""Labelled web pages to train main-text extraction on.

The pages are made up.  An element with the attribute ``keep`` and everything
in it is main text, up to elements with ``drop``; the rest of a page is not.  In a
page that starts with ``KEEP``, so is the text outside all block elements.
"""

KEEP = "<!--keep-->"

PAGES = (
    '<body><nav class="menu"><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul></nav><div class="ad">Buy one, get one free.</div>'
    '<article keep><h1>Bridge reopens after repairs</h1><p>The old bridge over the river was opened to traffic on Monday after two years of work.</p>'
    '<p>Engineers replaced most of the deck.</p><aside drop class="related"><a href="/b">More about bridges</a></aside><p>It rained.</p></article>'
    '<footer>&copy; 2020 Example News, all rights reserved</footer></body>',

    '<body><header class="site-header"><a href="/">Garden blog</a><div class="search"><p>Search this site</p></div></header>'
    '<div id="cookie-notice" class="notice"><p>We use cookies to make this site better. Read our policy.</p></div>'
    '<div id="main" class="content" keep><h2>Growing beans</h2><p>Beans like warm soil, so wait until the last frost has passed before you sow them outside.</p>'
    '<ul><li>Water them in the morning.</li><li>Give them a pole.</li></ul><blockquote>A bean a day.</blockquote></div>'
    '<div id="sidebar" class="sidebar widget"><h3>Archive</h3><ul><li><a href="/1">May</a></li><li><a href="/2">June</a></li></ul></div>'
    '<section id="comments" class="comments"><h3>2 comments</h3><div class="comment"><p>Thank you, this helped me a lot with my own garden this year!</p></div>'
    '<div class="comment reply"><p>Mine were all eaten by snails, sadly.</p></div></section><footer class="footer"><p>About and contact</p></footer></body>',

    '<body><div class="navbar"><div><a href="/a">Products</a></div><div><a href="/b">Prices</a></div></div><main keep><section><h1>How the pump works</h1>'
    '<p>The pump draws water through a filter and pushes it up to the tank, where a float closes the valve when it is full.</p>'
    '<pre>open valve; start pump</pre><table><tr><td>Power</td><td>40 W</td></tr><tr><td>Height</td><td>12 m</td></tr></table></section>'
    '<div drop class="advert banner"><p>Pumps on sale now. Order today and save a third of the price.</p></div><section><h2>Care</h2><p>Clean the filter monthly.</p></section></main>'
    '<div class="newsletter subscribe"><h4>Newsletter</h4><p>Subscribe to get our offers by mail every week.</p></div><footer><ul><li><a href="/x">Terms</a></li></ul></footer></body>',

    '<body><div class="banner alert"><p>This site will be closed for maintenance on Sunday night.</p></div><div class="wrapper"><div class="post" keep>'
    '<h1 class="title">A walk by the sea</h1><div class="text"><p>We left early and had the whole beach to ourselves until noon, when the first families came.</p>'
    '<p>The tide was low.</p></div><div drop class="share social"><a href="/s">Share</a><a href="/t">Tweet</a></div></div>'
    '<div class="sponsored promo"><h3>Sponsored</h3><p>Holiday flats from forty a night, book early to get the best view.</p></div>'
    '<ol class="comment-list"><li class="comment"><p>Which beach was it? It looks lovely in the pictures.</p></li></ol></div><div class="copyright">All rights reserved</div></body>',

    '<body><table class="layout"><tr><td class="menu left"><a href="/1">One</a> <a href="/2">Two</a></td><td class="body" keep><h1>Minutes of the meeting</h1>'
    '<p>The members agreed to paint the hall in spring and to ask for three offers before the end of the month.</p><p>Nobody objected.</p></td>'
    '<td class="right ads"><p>Cheap paint here</p></td></tr></table><div id="footer"><p>Webmaster</p></div></body>',

    '<body><nav><a href="/">Start</a></nav><aside class="notice"><p>You have read two of three free articles this month.</p></aside><article class="story" keep>'
    '<header drop><div class="breadcrumbs"><a href="/c">Culture</a></div></header><h1>New hall for the choir</h1><h2>Singers move in</h2>'
    '<p>After ten years in a gym the choir has a room of its own, with a stage and good sound.</p><figure><figcaption>The new stage.</figcaption></figure>'
    '<p>The first concert is in May.</p><section drop class="comments"><div><p>At last! I have been waiting for this since I was a child.</p></div></section>'
    '<footer drop><p>Written by our staff</p></footer></article><aside class="sidebar"><h3>Most read</h3><ol><li><a href="/m">Weather</a></li></ol></aside><footer><p>Imprint</p></footer></body>',

    '<body><div role="navigation"><ul><li><a href="/">Wiki</a></li></ul></div><div role="main" class="article" keep><h1>Copper</h1>'
    '<p>Copper is a soft metal that conducts heat and current well and has been worked for thousands of years.</p><dl><dt>Symbol</dt><dd>Cu</dd></dl>'
    '<div><p>It is found in ores.</p><p>It turns green in the rain.</p></div></div><div class="cookie consent popup"><p>Accept all cookies?</p></div>'
    '<div role="contentinfo"><p>Text may be copied freely.</p></div></body>',

    '<body><form id="aspnetForm" action="/page.aspx"><input type="hidden" value="x"><div class="header"><a href="/">Town council</a></div>'
    '<div class="menu"><ul><li><a href="/a">Offices</a></li><li><a href="/b">Forms</a></li></ul></div><div id="content" class="content" keep><h1>New opening hours</h1>'
    '<p>From the first of March the office in the town hall is open until six in the evening on Tuesdays and Thursdays.</p><p>Bring your papers.</p></div>'
    '<div class="footer"><p>Town council, all rights reserved</p></div></form></body>',

    '<body><div class="top"><form class="search" action="/find">Search the shop <input name="q"></form></div><div class="article" keep><h1>Sharpening a plane</h1>'
    '<p>Lay the iron flat on the stone and draw it towards you until a fine burr can be felt along the whole edge.</p><p>Then turn it over.</p></div>'
    '<form class="login" action="/in"><p>Sign in to write a comment</p>Name <input name="n"> Password <input name="p"></form>'
    '<form class="newsletter">Get our letter every month <input name="m"></form></body>',

    KEEP + 'The ferry does not run today because of the <b>storm</b>.<br>The next one leaves tomorrow at nine, if the wind has dropped by then.<br><br>Tickets stay valid.',

    KEEP + 'Thanks for the <i>recipe</i>!<br>I used less sugar, and it was still sweet enough for all of us.',

    '<a href="/">Home</a> | <a href="/list">List</a> | <a href="/help">Help</a><div class="text" keep><p>The lists show all stations with their height and the year in which they were built.</p></div>'
    '<a href="/top">Top</a>',
)
